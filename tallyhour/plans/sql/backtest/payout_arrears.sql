SELECT *, owed_to_date - paid_to_date AS arrears
FROM (
    SELECT week_start, partner,
           sum(coalesce(total_boost, 0)) OVER (PARTITION BY partner ORDER BY week_start) AS owed_to_date,
           (SELECT coalesce(sum(paid), 0) FROM ${instalments} i
            WHERE i.partner = w.partner AND i.week_start BETWEEN '2026-01-12' AND w.week_start
              AND paid_at < w.week_start + 14) AS paid_to_date
    FROM ${weekly_payouts} w
)
