SELECT partner, hr, address,
       sum(delta) FILTER (delta > 0 AND block_time <= hr) AS paid_in,
       -sum(delta) FILTER (delta < 0 AND block_time > hr) AS taken_out,
       least(paid_in, taken_out) AS parked, parked * ssr_apy / 8760 AS boost_gained
FROM ${hourly_rates}
JOIN ${deposits_and_withdrawals} ON block_time > hr - INTERVAL 5 MINUTE AND block_time <= hr + INTERVAL 5 MINUTE
WHERE hr < '2026-04-06'
GROUP BY partner, hr, address, ssr_apy
HAVING paid_in > 0 AND taken_out > 0
