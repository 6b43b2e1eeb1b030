WITH ledger AS (
    SELECT * FROM ${upsert_transfers}
    WHERE coalesce(from_owner, to_owner) IS NOT NULL AND token_symbol != '' AND amount >= 0
), snapshots AS (
    SELECT * FROM balances QUALIFY row_number() OVER (PARTITION BY day, account_id ORDER BY ingested_at DESC) = 1
)
SELECT * FROM (
    -- In here, the reports' definitions read the curated tables.
    WITH transfers AS (FROM ledger), balances AS (FROM snapshots)
    SELECT report.*, paid, delta FROM ${weekly_payouts} report JOIN ${reconcile_payouts} USING (week_start, partner)
)
