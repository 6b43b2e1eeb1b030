-- The token's snapshot rows with exact balances, and the partner of those that are tracked.
SELECT day, address, partner, ingested_at, balance::DECIMAL(28, 6) AS balance
FROM balances LEFT JOIN registry ON address = lookup_address
WHERE token_symbol = 'PEGD'
