SELECT * FROM balances WHERE token_symbol = 'PEGD' AND day BETWEEN '2026-01-11' AND '2026-04-05'
