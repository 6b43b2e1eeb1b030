SELECT week_start, partner, total_boost AS computed, paid, computed - paid AS delta,
       (10000 * delta)::DOUBLE / nullif(100 * paid, 0)::DOUBLE AS delta_pct
FROM ${weekly_payouts}
FULL JOIN (SELECT week_start, partner, sum(paid) AS paid FROM ${instalments} GROUP BY ALL) USING (week_start, partner)
