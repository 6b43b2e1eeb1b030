WITH holders AS (
    SELECT day, sum(balance) AS x, count(*) OVER (PARTITION BY day) AS n,
           sum(sum(balance)) OVER (PARTITION BY day) AS total,
           row_number() OVER ascending AS i, sum(sum(balance)) OVER ascending AS upto
    FROM ${token_snapshots}
    WHERE address IS NOT NULL AND partner IS NULL
    GROUP BY day, address
    HAVING x > 0
    WINDOW ascending AS (PARTITION BY day ORDER BY sum(balance), address)
)
SELECT day, n AS n_holders, total AS total_held, sum((2 * i - n - 1) * x) / (n * total) AS gini,
       sum(x) FILTER (i > n - 10) / total AS top_ten_share,
       count(*) FILTER (2 * (total - upto) <= total) AS majority_holders
FROM holders
GROUP BY day, n, total
