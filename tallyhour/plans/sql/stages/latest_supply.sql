SELECT day, total_supply AS supply FROM ${supply_by_day}
WHERE day BETWEEN '2026-03-29' AND '2026-04-08'
QUALIFY day = max(day) OVER ()
