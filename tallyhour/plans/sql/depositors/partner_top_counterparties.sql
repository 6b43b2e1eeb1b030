SELECT week_start, partner,
       row_number() OVER (
           PARTITION BY week_start, partner ORDER BY abs(sum(delta)) DESC, sum(abs(delta)) DESC, address
       )::INTEGER AS mover_rank,
       address, sum(greatest(delta, 0)) AS deposited, -sum(least(delta, 0)) AS withdrawn, sum(delta) AS net_flow
FROM ${deposits_and_withdrawals} JOIN ${report_weeks} USING (week_start)
GROUP BY week_start, partner, address
QUALIFY mover_rank <= 10
