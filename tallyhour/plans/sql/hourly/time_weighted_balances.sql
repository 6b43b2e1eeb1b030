SELECT b.partner, hr, balance AS sampled_balance,
       balance + coalesce(sum(delta * (1 - (epoch_us(block_time) - epoch_us(hr)) / 3.6e9)), 0) AS weighted_balance
FROM ${hourly_balances} b
LEFT JOIN ${partner_legs} l ON l.partner = b.partner AND date_trunc('hour', block_time) = hr AND block_time > hr
GROUP BY b.partner, hr, balance
