-- Every hour start of last week, and the completed ones of this week.
SELECT hr, if(hr < '2026-04-06', 'past_week', 'current_week_so_far') AS window_label
FROM range(TIMESTAMPTZ '2026-03-30', TIMESTAMPTZ '2026-04-08 15:00:00', INTERVAL 1 HOUR) AS hours(hr)
