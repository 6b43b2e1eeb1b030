WITH early_transfers AS (FROM transfers WHERE ingested_at < '2026-03-30'),
early_balances AS (FROM balances WHERE ingested_at < '2026-03-30'),
early AS (WITH transfers AS (FROM early_transfers), balances AS (FROM early_balances) FROM ${hourly_balances})
SELECT partner, hr, final.balance, if(hr < '2026-03-30', final.balance - early.balance, NULL) AS correction
FROM ${hourly_balances} final JOIN early USING (partner, hr)
