SELECT hr, (SELECT total_supply FROM ${supply_by_day} WHERE day = hr::DATE) AS total_supply FROM ${report_hours}
