SELECT hr, window_label,
       coalesce((SELECT total_supply FROM ${supply_by_day} WHERE day = hr::DATE),
                (SELECT supply FROM ${latest_supply})) AS total_supply
FROM ${recent_hours}
WHERE EXISTS ${latest_supply}
