-- A flow is in as many of a week's 168 samples as there are hour starts at or after it.
WITH moves AS (
    SELECT address, token_symbol, block_time AS t, delta FROM ${legs}
    WHERE block_date BETWEEN '2026-01-12' AND '2026-04-05'
    UNION ALL
    SELECT address, token_symbol, TIMESTAMPTZ '2026-01-12', balance::DECIMAL(28, 6) FROM balances
    WHERE day = '2026-01-11'
),
by_week AS (
    SELECT *, unnest((SELECT list(week_start) FROM ${report_weeks})) AS week_start
    FROM moves JOIN registry ON address = lookup_address
    WHERE token_symbol IS NOT NULL
)
SELECT week_start, partner, token_symbol,
       coalesce(sum(delta * least(168, (epoch_us(week_start + 7) - epoch_us(t)) // 3600000000))
                FILTER (t < week_start + 7), 0) / 168 AS avg_balance,
       coalesce(sum(delta) FILTER (t < week_start + 7), 0) AS closing_balance
FROM by_week
GROUP BY ALL
