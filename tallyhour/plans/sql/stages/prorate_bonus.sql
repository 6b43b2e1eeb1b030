SELECT * EXCLUDE (weekly_bonus), coalesce(weekly_bonus * hours_counted / 168, 0) AS bonus,
       boost + bonus AS total_boost
FROM ${period_rollup} LEFT JOIN bonuses USING (partner)
