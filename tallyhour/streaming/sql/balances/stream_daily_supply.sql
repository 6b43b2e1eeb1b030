WITH kept AS ${newest_snapshots}
SELECT day, count(*) AS n_accounts, sum(balance) AS total_supply,
       coalesce(sum(balance) FILTER (partner IS NOT NULL), 0) AS tracked_supply,
       greatest(sum(balance) FILTER (partner IS NULL), 0) AS residual_supply
FROM (WITH balances AS (FROM kept) FROM ${token_snapshots})
WHERE balance IS NOT NULL
GROUP BY day
