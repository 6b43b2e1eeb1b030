WITH moves AS (FROM ${deposits_and_withdrawals} WHERE block_time < '2026-04-06'),
members AS (
    SELECT partner, address, min(week_start) AS cohort_week,
           unnest(range((DATE '2026-04-06' - min(week_start)) // 7))::INTEGER AS weeks_later
    FROM moves WHERE delta > 0
    GROUP BY partner, address
),
positions AS (
    SELECT partner, address, cohort_week, weeks_later, sum(delta) AS held
    FROM members JOIN moves USING (partner, address)
    WHERE week_start <= cohort_week + 7 * weeks_later
    GROUP BY ALL
)
SELECT partner, cohort_week, weeks_later, count(*) AS cohort_size, count(*) FILTER (held > 0) AS n_retained,
       sum(greatest(held, 0)) AS retained_amount
FROM positions
GROUP BY ALL
