WITH known AS (
    SELECT *, date_trunc('week', day)::DATE AS week_start,
           count(DISTINCT day) OVER (PARTITION BY date_trunc('week', day)) AS n_days
    FROM ${token_snapshots}
    WHERE balance IS NOT NULL AND day BETWEEN '2026-01-12' AND '2026-04-05'
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY sum(balance) DESC, address)::INTEGER AS holder_rank,
       address, sum(balance) / n_days AS avg_balance,
       sum(balance) / sum(sum(balance)) OVER (PARTITION BY week_start) AS share
FROM known
WHERE address IS NOT NULL AND partner IS NULL
GROUP BY week_start, n_days, address
HAVING sum(balance) > 0
QUALIFY holder_rank <= 20
