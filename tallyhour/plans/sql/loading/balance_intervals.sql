WITH daily AS (
    SELECT address, token_symbol, day, sum(balance::DECIMAL(28, 6)) AS balance
    FROM balances WHERE address IS NOT NULL AND token_symbol IS NOT NULL AND balance IS NOT NULL
    GROUP BY ALL
),
day_after AS (SELECT * REPLACE (day + 1 AS day) FROM daily),
starts AS (FROM daily EXCEPT FROM day_after),
stops AS (FROM day_after EXCEPT FROM daily)
SELECT starts.address, starts.token_symbol, starts.day AS valid_from, stops.day AS valid_to, starts.balance
FROM starts ASOF JOIN stops
  ON stops.address = starts.address AND stops.token_symbol = starts.token_symbol AND starts.day < stops.day
