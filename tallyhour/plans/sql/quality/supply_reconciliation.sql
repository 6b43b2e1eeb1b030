WITH supplies AS (
    SELECT token_symbol, day, sum(balance::DECIMAL(28, 6)) AS supply
    FROM balances WHERE token_symbol IS NOT NULL AND balance IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT this.token_symbol, this.day, earlier.day AS previous_day, this.supply - earlier.supply AS supply_change
    FROM supplies this ASOF JOIN supplies earlier ON earlier.token_symbol = this.token_symbol AND this.day > earlier.day
)
SELECT pairs.*, coalesce(sum(delta) FILTER (from_owner IS NULL), 0) AS minted,
       coalesce(-sum(delta) FILTER (to_owner IS NULL), 0) AS burned, supply_change - minted + burned AS unexplained
FROM pairs LEFT JOIN (FROM ${legs} WHERE from_owner IS NULL OR to_owner IS NULL) l
  ON l.token_symbol = pairs.token_symbol AND block_date > previous_day AND block_date <= day
GROUP BY pairs.token_symbol, day, previous_day, supply_change
