-- Hour-start balances of last week and this week so far, for the partners and the residual.
WITH held AS (
    SELECT partner, hr,
           (SELECT coalesce(sum(balance), 0) FROM ${token_snapshots} s
            WHERE s.partner = grid.partner AND day = '2026-03-29')
         + (SELECT coalesce(sum(delta), 0) FROM ${partner_legs} l
            WHERE l.partner = grid.partner AND block_time BETWEEN '2026-03-30' AND hr) AS balance
    FROM (SELECT DISTINCT partner, unnest((SELECT list(hr) FROM ${recent_hours})) AS hr FROM registry) grid
)
SELECT * FROM held
UNION ALL
SELECT 'residual', hr, if(rest < 0, 0, rest)
FROM (
    SELECT hr, total_supply - (SELECT coalesce(sum(balance), 0) FROM held WHERE held.hr = s.hr) AS rest
    FROM ${hourly_supply_with_fallback} s
)
