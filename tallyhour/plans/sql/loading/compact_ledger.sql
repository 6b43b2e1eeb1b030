SELECT block_date, count(*) AS n_rows, count(*) AS n_transfers, sum(amount::DECIMAL(28, 6)) AS amount,
       max(ingested_at) AS last_ingested_at
FROM ${upsert_transfers}
GROUP BY block_date
