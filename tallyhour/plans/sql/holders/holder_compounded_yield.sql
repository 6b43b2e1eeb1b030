WITH spans AS (
    SELECT effective_time AS since, rate_per_second_ray / 1e27 AS factor,
           least(lead(effective_time) OVER (ORDER BY effective_time), '2026-04-06') AS until
    FROM ${stream_rate_history}
    WHERE effective_time < '2026-04-06'
),
grown AS (
    SELECT address, delta,
           coalesce(product(factor ** ((epoch_us(until) - epoch_us(greatest(since, t))) / 1e6)), 1) AS growth
    FROM ${holder_steps} LEFT JOIN spans ON until > t
    GROUP BY address, t, delta
)
SELECT address, round(sum(delta), 2) AS principal, round(fsum(delta * (growth - 1)), 2) AS savings_yield
FROM grown
GROUP BY address
