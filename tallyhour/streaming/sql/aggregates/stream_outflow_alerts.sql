WITH outflows AS (
    SELECT partner, time_bucket(INTERVAL 15 MINUTE, block_time) - to_minutes(earlier) AS window_start,
           -sum(delta) AS net_outflow
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM ${partner_legs})
    GROUP BY ALL
),
known AS (
    SELECT partner, day, sum(balance) AS base_balance FROM ${token_snapshots} WHERE balance IS NOT NULL GROUP BY ALL
)
SELECT outflows.*, base_balance
FROM outflows ASOF JOIN known ON known.partner = outflows.partner AND window_start::DATE > day
WHERE base_balance > 0 AND base_balance < 20 * net_outflow
