WITH booked AS (
    SELECT grain,
           if(grain IN ('detail', 'month'), strftime(hr, '%Y-%m'), 'all') AS accrual_month,
           if(grain IN ('detail', 'partner'), partner, 'all') AS booked_to,
           fsum(boost_hour) AS boost, coalesce(sum(weekly_bonus) / 168, 0) AS bonus, boost + bonus AS total_boost
    FROM (SELECT *, unnest(['detail', 'month', 'partner', 'total']) AS grain FROM ${hourly_accruals})
    LEFT JOIN bonuses USING (partner)
    GROUP BY grain, accrual_month, booked_to
)
SELECT grain, accrual_month, booked_to AS partner, round(COLUMNS('boost|bonus')::DECIMAL(38, 8), 2) FROM booked
