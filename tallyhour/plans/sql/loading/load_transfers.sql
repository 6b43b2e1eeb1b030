SELECT block_date,
       CASE WHEN coalesce(from_owner, to_owner) IS NULL THEN 'no_owner'
            WHEN coalesce(token_symbol, '') = '' THEN 'no_token'
            WHEN amount >= 0 THEN 'accepted'
            WHEN amount < 0 THEN 'negative_amount'
            ELSE 'no_amount' END AS status,
       count(*) AS n_rows, sum(amount::DECIMAL(28, 6)) AS amount
FROM transfers
GROUP BY ALL
