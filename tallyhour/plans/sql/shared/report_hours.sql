-- Every hour start of the twelve completed weeks.
SELECT hr, date_trunc('week', hr)::DATE AS week_start
FROM range(TIMESTAMPTZ '2026-01-12', TIMESTAMPTZ '2026-04-06', INTERVAL 1 HOUR) AS hours(hr)
