WITH changes AS (
    SELECT effective_time AS changed_at, lag(ssr_apy) OVER (ORDER BY effective_time) AS old_apy, ssr_apy AS new_apy
    FROM ${stream_rate_history}
    QUALIFY rate_per_second_ray != lag(rate_per_second_ray) OVER (ORDER BY effective_time)
        AND effective_date BETWEEN '2026-01-12' AND '2026-04-05'
)
SELECT changed_at, c.partner, old_apy, new_apy,
       coalesce(sum(delta) FILTER (block_time < changed_at), 0) AS net_before,
       coalesce(sum(delta) FILTER (block_time >= changed_at), 0) AS net_after
FROM (SELECT *, unnest((SELECT list(DISTINCT partner) FROM registry)) AS partner FROM changes) c
LEFT JOIN ${partner_legs} l ON l.partner = c.partner
 AND block_time >= changed_at - INTERVAL 72 HOUR AND block_time < changed_at + INTERVAL 72 HOUR
GROUP BY ALL
