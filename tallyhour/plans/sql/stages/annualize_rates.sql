SELECT trace_id, block_time, block_date, ingested_at, rate_per_second_ray, ssr_apy FROM ${rate_settings}
