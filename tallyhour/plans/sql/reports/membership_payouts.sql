WITH members AS ${active_partner_balances},
rests AS (
    SELECT hr, total_supply - (SELECT coalesce(sum(balance), 0) FROM members m WHERE m.hr = s.hr) AS rest
    FROM ${hourly_supply} s
),
owed AS (
    SELECT date_trunc('week', hr)::DATE AS week_start, partner, count(*) AS hours_counted,
           avg(balance) AS avg_balance, fsum(balance * ssr_apy / 8760) AS boost,
           coalesce(sum(weekly_bonus) / 168, 0) AS bonus, boost + bonus AS total_boost
    FROM (FROM members UNION ALL SELECT 'residual', hr, if(rest < 0, 0, rest) FROM rests)
    JOIN ${hourly_rates} USING (hr)
    LEFT JOIN bonuses USING (partner)
    GROUP BY week_start, partner
)
SELECT week_start, partner, hours_counted, round(COLUMNS('avg_balance|boost|bonus')::DECIMAL(38, 8), 2) FROM owed
