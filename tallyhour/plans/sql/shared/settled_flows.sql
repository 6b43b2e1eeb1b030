-- Every address's flows since the ledger began, counting only the latest delivery of each row.
-- Those from the first snapshot have no time.
WITH kept AS ${upsert_transfers}
SELECT address, block_time, delta FROM (WITH transfers AS (FROM kept) FROM ${legs})
WHERE token_symbol = 'PEGD' AND block_time >= '2026-01-05'
UNION ALL
SELECT address, NULL, balance::DECIMAL(28, 6) FROM ${newest_snapshots}
WHERE token_symbol = 'PEGD' AND day = '2026-01-04' AND address IS NOT NULL
