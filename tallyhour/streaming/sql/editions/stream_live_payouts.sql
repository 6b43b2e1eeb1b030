WITH editions AS (
    SELECT DISTINCT date_trunc('hour', ingested_at) + INTERVAL 1 HOUR AS as_of, date_trunc('week', as_of) AS monday,
           monday - INTERVAL 7 DAY AS opens, opens::DATE - 1 AS anchor_day, as_of::DATE AS today
    FROM (SELECT ingested_at FROM traces UNION SELECT ingested_at FROM transfers UNION SELECT ingested_at FROM balances)
    WHERE ingested_at >= '2026-01-12'
), hours AS (
    SELECT *, hr::DATE AS day FROM (SELECT *, unnest(range(opens, as_of, INTERVAL 1 HOUR)) AS hr FROM editions)
), moves AS (
    SELECT as_of, partner, opens AS hr, balance AS delta
    FROM editions JOIN ${token_snapshots} ON day = anchor_day AND ingested_at < as_of
    UNION ALL
    SELECT as_of, partner, hr, delta
    FROM editions JOIN (
        SELECT partner, block_date, date_trunc('hour', ingested_at) AS arrived, sum(delta) AS delta,
               date_trunc('hour', block_time - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS hr
        FROM ${partner_legs} GROUP BY ALL
    ) ON block_date > anchor_day AND arrived < as_of
), held AS (
    SELECT as_of, partner, hr, coalesce(sum(sum(delta)) OVER (PARTITION BY as_of, partner ORDER BY hr), 0) AS balance
    FROM (SELECT as_of, hr, partner FROM hours, (SELECT DISTINCT partner FROM registry))
    LEFT JOIN moves USING (as_of, partner, hr)
    GROUP BY as_of, partner, hr
), supply AS (
    SELECT as_of, day, sum(balance) AS total
    FROM editions JOIN (
        SELECT day, date_trunc('hour', ingested_at) AS arrived, sum(balance) AS balance
        FROM ${token_snapshots} GROUP BY ALL
    ) ON day BETWEEN anchor_day AND today AND arrived < as_of
    GROUP BY as_of, day
), residual AS (
    SELECT as_of, hr, coalesce(supply.total, newest.total) - coalesce(tracked, 0) AS rest
    FROM hours
    LEFT JOIN supply USING (as_of, day)
    JOIN (SELECT DISTINCT ON (as_of) as_of, total FROM supply ORDER BY day DESC) newest USING (as_of)
    LEFT JOIN (SELECT as_of, hr, sum(balance) AS tracked FROM held GROUP BY ALL) USING (as_of, hr)
), closing_calls AS (
    SELECT DISTINCT ON (as_of, block_date) as_of, block_time AS hr, ssr_apy
    FROM editions JOIN ${rate_settings} ON ingested_at < as_of
    ORDER BY block_time DESC, rate_per_second_ray DESC
), owed AS (
    SELECT as_of, partner, hr < monday AS is_past, count(*) AS n_hours, avg(balance) AS avg_balance,
           sum(balance::DOUBLE * ssr_apy / 8760) AS boost, coalesce(max(weekly_bonus), 0) * count(*) / 168 AS bonus
    FROM (FROM held UNION ALL SELECT as_of, 'residual', hr, if(rest < 0, 0, rest) FROM residual)
    JOIN (FROM hours ASOF LEFT JOIN closing_calls USING (as_of, hr)) USING (as_of, hr)
    LEFT JOIN bonuses USING (partner)
    GROUP BY as_of, partner, is_past
)
SELECT as_of, partner, round(COLUMNS(* EXCLUDE (as_of, partner, current_week_hours))::DECIMAL(38, 8), 2),
       current_week_hours
FROM (
    SELECT as_of, partner, past.avg_balance AS past_week_avg_balance, past.boost AS past_week_boost,
           past.bonus AS past_week_bonus, past.boost + past.bonus AS past_week_total,
           so_far.avg_balance AS current_week_avg_balance, so_far.boost AS current_week_boost_so_far,
           so_far.bonus AS current_week_bonus_so_far, so_far.boost + so_far.bonus AS current_week_total_so_far,
           coalesce(so_far.n_hours, 0) AS current_week_hours
    FROM (FROM owed WHERE is_past) past LEFT JOIN (FROM owed WHERE NOT is_past) so_far USING (as_of, partner)
)
