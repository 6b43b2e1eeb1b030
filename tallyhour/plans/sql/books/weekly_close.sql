-- Moving a week onto its own snapshot shifts all of its hourly balances by one amount.
WITH shifts AS (
    SELECT partner, week_start,
           (SELECT coalesce(sum(balance), 0) FROM ${token_snapshots} s
            WHERE s.partner = grid.partner AND day = week_start - 1)
         - (SELECT coalesce(sum(delta), 0) FROM ${partner_legs} l
            WHERE l.partner = grid.partner AND block_date BETWEEN '2026-01-12' AND week_start - 1)
         - anchor_balance AS shift
    FROM ${partner_weeks} grid JOIN ${opening_balances} USING (partner)
),
held AS (
    SELECT partner, hr, balance + shift AS balance
    FROM ${hourly_balances} JOIN ${report_hours} USING (hr) JOIN shifts USING (partner, week_start)
),
rests AS (
    SELECT hr, total_supply - (SELECT coalesce(sum(balance), 0) FROM held WHERE held.hr = s.hr) AS rest
    FROM ${hourly_supply} s
),
owed AS (
    SELECT date_trunc('week', hr)::DATE AS week_start, partner, avg(balance) AS avg_balance,
           fsum(balance * ssr_apy / 8760) AS boost, coalesce(max(weekly_bonus), 0) AS bonus,
           boost + bonus AS total_boost
    FROM (FROM held UNION ALL SELECT 'residual', hr, if(rest < 0, 0, rest) FROM rests)
    JOIN ${hourly_rates} USING (hr)
    LEFT JOIN bonuses USING (partner)
    GROUP BY week_start, partner
)
SELECT week_start, partner, round(COLUMNS('avg_balance|boost|bonus')::DECIMAL(38, 8), 2) FROM owed
