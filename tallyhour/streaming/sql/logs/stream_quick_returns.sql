WITH moves AS ${deposits_and_withdrawals}
SELECT DISTINCT partner, address, d.transfer_id AS deposit_id, w.transfer_id AS withdrawal_id,
       d.block_time AS deposited_at, w.block_time AS withdrawn_at, amount,
       date_trunc('hour', w.block_time - INTERVAL 1 MICROSECOND) >= d.block_time AS sampled
FROM moves d JOIN moves w USING (partner, address, amount)
WHERE d.delta > 0 AND w.delta < 0 AND w.block_time >= d.block_time AND w.block_time < d.block_time + INTERVAL 1 HOUR
