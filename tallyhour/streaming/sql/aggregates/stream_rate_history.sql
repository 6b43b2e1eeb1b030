SELECT DISTINCT ON (block_date) block_date AS effective_date, block_time AS effective_time, rate_per_second_ray, ssr_apy
FROM ${rate_settings}
ORDER BY block_time DESC, rate_per_second_ray DESC
