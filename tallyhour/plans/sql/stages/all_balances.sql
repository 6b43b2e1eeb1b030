FROM ${hourly_balances} UNION ALL FROM ${residual_balance}
