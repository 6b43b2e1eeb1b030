SELECT day, token_symbol, sum(held) AS total_supply, count(address) FILTER (held > 0) AS n_holders,
       day = max(day) OVER (PARTITION BY token_symbol) AS is_latest
FROM (SELECT day, token_symbol, address, sum(balance::DECIMAL(28, 6)) AS held FROM balances GROUP BY ALL)
WHERE token_symbol IS NOT NULL
GROUP BY day, token_symbol
