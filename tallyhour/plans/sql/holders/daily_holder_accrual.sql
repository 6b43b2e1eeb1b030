SELECT day, address, balance, effective_date AS rate_date, ssr_apy, balance * ssr_apy / 365 AS accrual
FROM (SELECT day, address, sum(balance) AS balance FROM ${token_snapshots} GROUP BY ALL)
ASOF LEFT JOIN ${rate_history} ON day >= effective_date
WHERE address IS NOT NULL AND balance IS NOT NULL
