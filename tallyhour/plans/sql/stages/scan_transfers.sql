SELECT * FROM transfers WHERE token_symbol = 'PEGD' AND block_time >= '2026-01-12' AND block_time < '2026-04-06'
