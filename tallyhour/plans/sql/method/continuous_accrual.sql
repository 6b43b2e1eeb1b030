-- Cut each partner's weeks wherever its balance or the rate changes, and add up the rectangles.
WITH apys AS (SELECT block_time, max(ssr_apy) AS ssr_apy FROM ${rate_settings} GROUP BY block_time),
steps AS ${partner_steps},
cuts AS (
    SELECT partner, week_start::TIMESTAMPTZ AS cut FROM ${partner_weeks}
    UNION SELECT partner, t FROM steps
    UNION SELECT partner, unnest((SELECT list(block_time) FROM apys)) FROM registry
),
pieces AS (
    SELECT partner, cut, lead(cut, 1, '2026-04-06') OVER (PARTITION BY partner ORDER BY cut) AS next_cut
    FROM cuts WHERE cut >= '2026-01-12' AND cut < '2026-04-06'
)
SELECT date_trunc('week', cut)::DATE AS week_start, pieces.partner,
       round(fsum(coalesce(balance, 0) * ssr_apy * (epoch_us(next_cut) - epoch_us(cut))) / 31536000e6, 2) AS boost
FROM pieces
ASOF LEFT JOIN steps ON steps.partner = pieces.partner AND cut >= t
ASOF LEFT JOIN apys ON cut >= block_time
GROUP BY ALL
