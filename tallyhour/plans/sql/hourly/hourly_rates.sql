SELECT hr, effective_time, ssr_apy
FROM (SELECT hr FROM ${report_hours} UNION SELECT hr FROM ${recent_hours})
ASOF LEFT JOIN ${stream_rate_history} ON hr >= effective_time
