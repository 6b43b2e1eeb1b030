SELECT 'rate_history' AS view_name, count(*) AS n_rows, coalesce(sum(ssr_apy), 0) AS control_total FROM ${rate_history}
UNION ALL SELECT 'weekly_payouts', count(*), coalesce(sum(total_boost), 0) FROM ${weekly_payouts}
UNION ALL SELECT 'current_payouts', count(*), coalesce(sum(past_week_total), 0) FROM ${current_payouts}
UNION ALL SELECT 'reconcile_payouts', count(*), coalesce(sum(paid), 0) FROM ${reconcile_payouts}
UNION ALL SELECT 'weekly_totals', count(*), coalesce(sum(computed_total), 0) FROM ${weekly_totals}
