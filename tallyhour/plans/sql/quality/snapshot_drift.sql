WITH pairs AS (
    SELECT address, day, partner, lag(day) OVER earlier AS previous_day,
           sum(balance) - lag(sum(balance)) OVER earlier AS snapshot_change
    FROM ${token_snapshots}
    WHERE address IS NOT NULL AND balance IS NOT NULL
    GROUP BY address, day, partner
    WINDOW earlier AS (PARTITION BY address ORDER BY day)
)
SELECT pairs.*, coalesce(sum(delta), 0) AS net_transfers, snapshot_change - net_transfers AS drift
FROM pairs LEFT JOIN ${legs} l
  ON l.address = pairs.address AND token_symbol = 'PEGD' AND block_date > previous_day AND block_date <= day
GROUP BY pairs.address, day, partner, previous_day, snapshot_change
HAVING drift != 0
