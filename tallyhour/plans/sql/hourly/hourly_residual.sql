WITH hours AS (
    SELECT hr, total_supply, coalesce(sum(balance), 0) AS tracked_total, total_supply - tracked_total AS rest,
           coalesce(total_supply, (
               SELECT arg_max_null(total_supply, day) FROM ${supply_by_day}
               WHERE day BETWEEN '2026-01-11' AND '2026-04-08'
           )) - tracked_total AS fallback_rest
    FROM ${hourly_supply} LEFT JOIN ${hourly_balances} USING (hr)
    GROUP BY hr, total_supply
)
SELECT hr, total_supply, tracked_total, if(rest < 0, 0, rest) AS residual,
       if(fallback_rest < 0, 0, fallback_rest) AS fallback_residual
FROM hours
