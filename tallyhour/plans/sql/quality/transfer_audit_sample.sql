WITH population AS (
    SELECT DISTINCT date_trunc('week', block_time)::DATE AS week_start, partner, transfer_id, block_time,
           amount::DECIMAL(28, 6) AS amount
    FROM ${upsert_transfers} JOIN registry ON lookup_address IN (from_owner, to_owner)
    WHERE token_symbol = 'PEGD' AND amount > 0 AND block_date BETWEEN '2026-01-12' AND '2026-04-05'
),
laid_out AS (
    SELECT *, sum(amount) OVER (PARTITION BY week_start, partner) AS total,
           sum(amount) OVER (PARTITION BY week_start, partner ORDER BY block_time, transfer_id) AS upto
    FROM population
)
SELECT week_start, partner, transfer_id, amount, count(*)::INTEGER AS hits
FROM (SELECT *, unnest(generate_series(1, 25)) AS k FROM laid_out)
WHERE total * (2 * k - 1) > 50 * (upto - amount) AND total * (2 * k - 1) <= 50 * upto
GROUP BY ALL
