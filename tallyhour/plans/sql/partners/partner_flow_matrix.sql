WITH gross AS (
    SELECT date_trunc('week', block_time)::DATE AS week_start,
           coalesce(sender.partner, if(from_owner IS NULL, '(mint)', 'residual')) AS source,
           coalesce(receiver.partner, if(to_owner IS NULL, '(burn)', 'residual')) AS target,
           count(*) AS n_transfers, coalesce(sum(amount::DECIMAL(28, 6)), 0) AS amount
    FROM ${scan_transfers}
    LEFT JOIN registry sender ON sender.lookup_address = from_owner
    LEFT JOIN registry receiver ON receiver.lookup_address = to_owner
    WHERE coalesce(from_owner, to_owner) IS NOT NULL
    GROUP BY ALL
)
SELECT forth.*, forth.amount - coalesce(back.amount, 0) AS net_amount
FROM gross forth LEFT JOIN gross back
  ON back.week_start = forth.week_start AND back.source = forth.target AND back.target = forth.source
