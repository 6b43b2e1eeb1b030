WITH lags AS (
    SELECT 'traces' AS source, block_date AS day, date_diff('microsecond', block_time, ingested_at) / 1e6 AS seconds
    FROM traces
    UNION ALL SELECT 'transfers', block_date, date_diff('microsecond', block_time, ingested_at) / 1e6 FROM transfers
    UNION ALL SELECT 'balances', day, date_diff('microsecond', (day + 1)::TIMESTAMPTZ, ingested_at) / 1e6 FROM balances
),
grid AS (
    SELECT unnest(['traces', 'transfers', 'balances']) AS source, start::DATE AS day
    FROM generate_series(DATE '2026-01-05', DATE '2026-04-08', INTERVAL 1 DAY) AS days(start)
),
counted AS (
    SELECT source, day, count(seconds) AS n_rows, count(*) FILTER (seconds > 21600) AS late_rows,
           max(seconds) AS max_lag_seconds
    FROM grid LEFT JOIN lags USING (source, day)
    GROUP BY ALL
)
SELECT *, CASE WHEN n_rows = 0 THEN 'missing'
               WHEN 2 * n_rows < median(n_rows) OVER (PARTITION BY source) THEN 'thin'
               ELSE 'ok' END AS status
FROM counted
