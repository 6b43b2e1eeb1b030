SELECT effective_date, rate_per_second_ray, ssr_apy FROM ${stream_rate_history}
