SELECT * EXCLUDE (weekly_bonus), coalesce(weekly_bonus, 0) AS bonus, boost + bonus AS total_boost
FROM ${weekly_rollup} LEFT JOIN bonuses USING (partner)
