SELECT partner, hr, window_label, balance, ssr_apy, balance * ssr_apy / 8760 AS boost_hour
FROM ${recent_balances} JOIN ${asof_rates} USING (hr)
