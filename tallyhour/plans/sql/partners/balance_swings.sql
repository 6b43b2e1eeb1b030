WITH moves AS (
    SELECT partner, week_start, TIMESTAMPTZ '-infinity' AS t, 0 AS delta FROM ${partner_weeks}
    UNION ALL
    SELECT partner, date_trunc('week', block_time)::DATE, block_time, sum(delta) FROM ${partner_statement} GROUP BY ALL
),
series AS (
    SELECT *, anchor_balance + sum(delta) OVER (PARTITION BY partner ORDER BY week_start, t) AS balance
    FROM moves JOIN ${opening_balances} USING (partner)
)
SELECT week_start, partner, first(balance ORDER BY t) AS open_balance, max(balance) AS high_balance,
       min(balance) AS low_balance, last(balance ORDER BY t) AS close_balance, max(peak - balance) AS max_drawdown
FROM (SELECT *, max(balance) OVER (PARTITION BY partner, week_start ORDER BY t) AS peak FROM series)
GROUP BY ALL
