WITH moves AS (FROM transfers WHERE token_symbol = 'PEGD'),
known AS (FROM ${token_snapshots} WHERE balance IS NOT NULL),
spellings AS (
    SELECT address, bool_or(in_ledger) AS in_ledger,
           translate(address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (
        SELECT unnest([from_owner, to_owner]) AS address, true AS in_ledger FROM moves
        UNION ALL SELECT lookup_address, false FROM registry
    )
    GROUP BY address
)
SELECT lookup_address, partner,
       count(transfer_id) AS n_transfers, min(block_time) AS first_transfer, max(block_time) AS last_transfer,
       (SELECT count(DISTINCT day) FROM known WHERE address = lookup_address) AS snapshot_days,
       (SELECT coalesce(sum(balance), 0) FROM known
        WHERE address = lookup_address AND day = '2026-01-11') AS anchor_balance,
       EXISTS (FROM known WHERE address = lookup_address AND day = '2026-01-11') AS has_anchor,
       (SELECT count(*) FROM spellings own JOIN spellings other USING (folded)
        WHERE own.address = lookup_address AND other.address != lookup_address AND other.in_ledger) AS n_lookalikes
FROM registry LEFT JOIN moves ON lookup_address IN (from_owner, to_owner)
GROUP BY lookup_address, partner
