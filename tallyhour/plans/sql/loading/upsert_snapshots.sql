SELECT day, token_symbol, count(*) AS n_accounts,
       count(*) FILTER (EXISTS (
           FROM balances b
           WHERE b.day = kept.day AND b.account_id = kept.account_id AND b.ingested_at < kept.ingested_at
       )) AS n_restated,
       sum(balance::DECIMAL(28, 6)) AS total_supply
FROM ${newest_snapshots} kept
WHERE token_symbol IS NOT NULL
GROUP BY day, token_symbol
