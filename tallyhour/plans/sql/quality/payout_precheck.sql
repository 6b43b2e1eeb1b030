WITH snapshots AS ${token_snapshots},
checks AS (
    SELECT c.partner, past_week_total AS amount, past_week_total - total_boost AS history_gap,
           if(c.partner = 'residual', NULL,
              (SELECT coalesce(sum(if(day = '2026-04-05', balance, -balance)), 0) FROM snapshots s
               WHERE s.partner = c.partner AND day IN ('2026-03-29', '2026-04-05'))
            - (SELECT coalesce(sum(delta), 0) FROM ${partner_legs} l
               WHERE l.partner = c.partner AND block_date BETWEEN '2026-03-30' AND '2026-04-05')) AS closing_gap,
           (SELECT count(*) FROM ${asof_rates} WHERE window_label = 'past_week' AND ssr_apy IS NULL) AS unrated_hours,
           (SELECT count(*) FROM ${recent_balances} b
            WHERE b.partner = c.partner AND hr < '2026-04-06' AND balance < 0) AS negative_hours,
           if(c.partner != 'residual', 0,
              (SELECT 7 - count(DISTINCT day) FROM snapshots
               WHERE balance IS NOT NULL AND day BETWEEN '2026-03-30' AND '2026-04-05')) AS supply_gap_days
    FROM ${current_payouts} c LEFT JOIN ${weekly_payouts} w ON w.partner = c.partner AND week_start = '2026-03-30'
)
SELECT *, unrated_hours = 0 AND negative_hours = 0 AND supply_gap_days = 0
          AND coalesce(200 * abs(history_gap) <= abs(amount), false) AS cleared
FROM checks
