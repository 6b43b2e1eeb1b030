SELECT week_start, sum(computed) AS computed_total, sum(paid) AS paid_total, sum(computed) - sum(paid) AS delta,
       100 * (sum(computed) - sum(paid)) / nullif(sum(paid), 0) AS delta_pct,
       count(*) - count(computed + paid) AS n_unmatched
FROM ${reconcile_payouts}
GROUP BY week_start
