SELECT l.partner, date_trunc('hour', block_time) AS hr, count(*) AS n_transfers,
       coalesce(sum(delta) FILTER (address = to_owner), 0) AS inflow,
       coalesce(-sum(delta) FILTER (address = from_owner), 0) AS outflow, coalesce(sum(delta), 0) AS net_flow
FROM ${partner_legs} l
ANTI JOIN registry other
  ON other.partner = l.partner AND other.lookup_address = if(address = to_owner, from_owner, to_owner)
GROUP BY ALL
