WITH known AS (
    SELECT *, date_trunc('week', day)::DATE AS week_start FROM ${token_snapshots} WHERE balance IS NOT NULL
),
cells AS (
    SELECT week_start, partner,
           (SELECT count(DISTINCT day) FROM known k WHERE k.week_start = grid.week_start) AS n_days,
           (SELECT coalesce(sum(balance), 0) FROM known k
            WHERE k.week_start = grid.week_start AND coalesce(k.partner, 'residual') = grid.partner) AS held,
           (SELECT avg(ssr_apy) FROM ${hourly_rates} WHERE date_trunc('week', hr) = grid.week_start) AS apy
    FROM (FROM ${partner_weeks} UNION ALL SELECT 'residual', week_start FROM ${report_weeks}) grid
)
SELECT week_start, partner, n_days, held / nullif(n_days, 0) AS avg_balance, avg_balance * apy * 7 / 365 AS boost
FROM cells
