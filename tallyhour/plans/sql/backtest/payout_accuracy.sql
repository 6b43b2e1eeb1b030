SELECT partner, count(delta) AS weeks_compared,
       count(*) FILTER (delta BETWEEN -max_abs AND max_abs OR delta_pct BETWEEN -max_pct AND max_pct) AS weeks_within,
       min(delta) AS min_delta, max(delta) AS max_delta,
       min(delta_pct) AS min_delta_pct, max(delta_pct) AS max_delta_pct
FROM ${reconcile_payouts} LEFT JOIN tolerances USING (partner)
GROUP BY partner
