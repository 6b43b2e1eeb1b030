SELECT partner, current_week_hours AS hours_counted, current_week_avg_balance AS avg_balance,
       current_week_boost_so_far AS boost, current_week_bonus_so_far AS bonus, current_week_total_so_far AS total_boost
FROM ${current_payouts}
WHERE partner != 'residual'
