WITH steps AS (
    SELECT partner, outsider, block_time,
           sum(sum(delta)) OVER (PARTITION BY partner, outsider ORDER BY block_time) AS held
    FROM ${outside_moves}
    GROUP BY partner, outsider, block_time
)
SELECT date_trunc('week', hr)::DATE AS week_start, grid.partner, grid.outsider AS depositor, sum(held) AS weight
FROM (FROM (SELECT DISTINCT partner, outsider FROM steps) JOIN ${partner_hours} USING (partner)) grid
ASOF JOIN steps ON steps.partner = grid.partner AND steps.outsider = grid.outsider AND hr >= block_time
WHERE held > 0
GROUP BY ALL
