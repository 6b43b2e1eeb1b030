WITH owed AS ${prorate_bonus}
SELECT past.partner,
       past.avg_balance AS past_week_avg_balance, past.boost AS past_week_boost,
       past.bonus AS past_week_bonus, past.total_boost AS past_week_total,
       so_far.avg_balance AS current_week_avg_balance, so_far.boost AS current_week_boost_so_far,
       so_far.bonus AS current_week_bonus_so_far, so_far.total_boost AS current_week_total_so_far,
       coalesce(so_far.hours_counted, 0) AS current_week_hours
FROM owed past LEFT JOIN owed so_far ON so_far.partner = past.partner AND so_far.window_label != 'past_week'
WHERE past.window_label = 'past_week'
