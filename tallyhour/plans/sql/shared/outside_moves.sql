-- The token's transfers between a partner and an outside address, signed as the partner sees them.
SELECT partner, if(address = to_owner, from_owner, to_owner) AS outsider, transfer_id, block_time, amount, delta,
       date_trunc('week', block_time)::DATE AS week_start
FROM ${partner_legs}
WHERE outsider IS NOT NULL AND outsider NOT IN (SELECT lookup_address FROM registry)
