SELECT partner, window_label, count(*) AS hours_counted, avg(balance) AS avg_balance, fsum(boost_hour) AS boost
FROM ${hourly_accrual}
GROUP BY ALL
