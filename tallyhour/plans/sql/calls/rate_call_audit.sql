WITH calls AS (
    SELECT DISTINCT trace_id, block_time, block_date, hex(input[37:68]) AS value_hex,
           CASE WHEN NOT coalesce(success, false) THEN 'failed'
                WHEN octet_length(input) < 68 THEN 'short_input'
                WHEN hex(input[5:36]) != rpad(hex('ssr'), 64, '0') THEN 'other_key'
                WHEN block_date < '2024-09-01' THEN 'before_start' END AS fault
    FROM traces
    WHERE hex(to_address) = repeat('5A', 20) AND starts_with(hex(input), '29AE8114')
),
ranked AS (
    SELECT *, first(trace_id) OVER (
        PARTITION BY block_date, fault ORDER BY block_time DESC, value_hex DESC, trace_id DESC
    ) AS winner
    FROM calls
)
SELECT trace_id, block_time, coalesce(fault, if(trace_id = winner, 'effective', 'superseded')) AS status,
       if(status = 'superseded', winner, NULL) AS superseded_by
FROM ranked
