SELECT week_start, partner, count(*) AS hours_counted, avg(balance) AS avg_balance, fsum(boost_hour) AS boost
FROM ${hourly_accruals} JOIN ${report_hours} USING (hr)
GROUP BY ALL
