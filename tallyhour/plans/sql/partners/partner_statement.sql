SELECT partner, block_time, transfer_id, coalesce(sum(delta), 0) AS delta,
       anchor_balance
       + coalesce(sum(sum(delta)) OVER (PARTITION BY partner ORDER BY block_time, transfer_id), 0) AS balance
FROM ${partner_legs} JOIN ${opening_balances} USING (partner)
WHERE block_date BETWEEN '2026-01-12' AND '2026-04-05'
GROUP BY partner, anchor_balance, block_time, transfer_id
