WITH kept_transfers AS ${upsert_transfers},
kept_balances AS ${newest_snapshots},
clean AS (WITH transfers AS (FROM kept_transfers), balances AS (FROM kept_balances) FROM ${weekly_payouts})
SELECT week_start, partner, raw.avg_balance AS raw_avg_balance, clean.avg_balance AS clean_avg_balance,
       raw.total_boost AS raw_total, clean.total_boost AS clean_total, raw_total - clean_total AS overcount
FROM ${weekly_payouts} raw JOIN clean USING (week_start, partner)
