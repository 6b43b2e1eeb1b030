SELECT DISTINCT transfer_id, block_time, token_symbol, from_owner, to_owner, amount FROM transfers
