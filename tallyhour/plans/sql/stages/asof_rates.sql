SELECT hr, window_label, effective_time, rate_per_second_ray, ssr_apy
FROM ${recent_hours} ASOF LEFT JOIN ${stream_rate_history} ON hr >= effective_time
