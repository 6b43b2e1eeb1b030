SELECT hr, sum(balance) AS tracked_total FROM ${hourly_balances} GROUP BY hr
