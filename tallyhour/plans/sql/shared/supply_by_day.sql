-- The token's supply on every day that has a snapshot row.
SELECT day, sum(balance) AS total_supply FROM ${token_snapshots} GROUP BY day
