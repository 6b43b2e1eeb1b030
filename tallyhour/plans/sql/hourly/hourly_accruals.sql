SELECT partner, hr, balance, ssr_apy, balance * ssr_apy / 8760 AS boost_hour,
       sum(boost_hour) OVER (PARTITION BY partner, date_trunc('week', hr) ORDER BY hr) AS week_to_date
FROM ${all_balances} JOIN ${hourly_rates} USING (hr)
