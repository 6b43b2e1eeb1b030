SELECT address, coalesce(sum(delta), 0) AS balance, max(block_time) AS last_transfer
FROM ${settled_flows}
GROUP BY address
