-- The parameter settings that are rate calls.
SELECT *, digits::DOUBLE AS rate_per_second_ray, (digits::DOUBLE / 1e27) ** (365 * 86400) - 1 AS ssr_apy
FROM ${parameter_settings}
WHERE hex(to_address) = repeat('5A', 20) AND key_hex = rpad(hex('ssr'), 64, '0') AND block_date >= '2024-09-01'
