SELECT date_trunc('week', hr)::DATE AS week_start, partner,
       round(fsum(sampled_balance * ssr_apy / 8760), 2)::DECIMAL(28, 2) AS sampled_boost,
       round(fsum(weighted_balance * ssr_apy / 8760), 2)::DECIMAL(28, 2) AS weighted_boost,
       sampled_boost - weighted_boost AS boost_error, 100 * boost_error / nullif(weighted_boost, 0) AS error_pct
FROM ${time_weighted_balances} JOIN ${hourly_rates} USING (hr)
GROUP BY week_start, partner
