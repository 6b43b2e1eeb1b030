WITH shares AS (
    SELECT week_start, partner, coalesce(depositor, 'unassigned') AS recipient, (total_boost * 100)::HUGEINT AS total,
           coalesce((weight * 1000000)::HUGEINT, 1) AS units, sum(units) OVER (PARTITION BY week_start, partner) AS pool
    FROM ${weekly_payouts} LEFT JOIN ${depositor_weights} USING (week_start, partner)
    WHERE total_boost > 0 AND partner != 'residual'
),
entries AS (
    SELECT partner, recipient, 0 AS cents_paid,
           total * units // pool + (row_number() OVER (payout ORDER BY total * units % pool DESC, recipient)
                                    <= total - sum(total * units // pool) OVER payout)::INTEGER AS cents_entitled
    FROM shares WINDOW payout AS (PARTITION BY week_start, partner)
    UNION ALL
    SELECT partner, coalesce(recipient, 'unassigned'), (coalesce(paid, 0) * 100)::HUGEINT, 0 FROM ${instalments}
    WHERE partner IN (SELECT partner FROM registry) AND week_start IN (SELECT week_start FROM ${report_weeks})
),
accounts AS (
    SELECT partner, recipient, sum(cents_entitled) / 100 AS entitled, sum(cents_paid) / 100 AS paid,
           sum(cents_entitled - cents_paid) / 100 AS due
    FROM entries GROUP BY ALL
)
SELECT accounts.*, CASE WHEN due = 0 THEN 'settled' WHEN due < 0 THEN 'overpaid'
                        WHEN recipient != 'unassigned' AND cleared THEN 'issued' ELSE 'held' END AS status
FROM accounts LEFT JOIN ${payout_precheck} USING (partner)
