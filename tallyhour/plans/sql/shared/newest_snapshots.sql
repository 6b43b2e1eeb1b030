-- The latest delivery of each day's snapshot of each account.
SELECT * FROM balances
QUALIFY row_number() OVER (PARTITION BY day, account_id ORDER BY ingested_at DESC) = 1
