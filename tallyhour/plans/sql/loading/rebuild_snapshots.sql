SELECT day::DATE AS day, address, sum(net) AS balance
FROM (
    SELECT address, sum(delta) AS net,
           unnest(generate_series(coalesce(block_time::DATE, '2026-01-05'), DATE '2026-04-07', INTERVAL 1 DAY)) AS day
    FROM ${settled_flows}
    GROUP BY address, block_time::DATE
)
GROUP BY ALL
HAVING balance != 0
