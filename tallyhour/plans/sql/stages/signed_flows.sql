SELECT to_owner AS address, block_time, if(from_owner = to_owner, 0, amount) AS delta
FROM ${scan_transfers} WHERE to_owner IS NOT NULL
UNION ALL
SELECT from_owner, block_time, -amount
FROM ${scan_transfers} WHERE from_owner IS NOT NULL AND from_owner IS DISTINCT FROM to_owner
