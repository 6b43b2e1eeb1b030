SELECT * EXCLUDE (key_hex, digits, rate_per_second_ray, ssr_apy) FROM ${rate_settings}
