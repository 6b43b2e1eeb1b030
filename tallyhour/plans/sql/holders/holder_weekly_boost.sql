WITH steps AS ${holder_steps},
grid AS (SELECT address, unnest((SELECT list(hr) FROM ${report_hours})) AS hr FROM (SELECT DISTINCT address FROM steps))
SELECT week_start, grid.address, sum(balance) / 168 AS avg_balance, fsum(coalesce(balance, 0) * ssr_apy / 8760) AS boost
FROM grid
JOIN ${report_hours} USING (hr)
JOIN ${hourly_rates} USING (hr)
ASOF LEFT JOIN steps ON steps.address = grid.address AND hr >= t
GROUP BY ALL
HAVING bool_or(balance != 0)
