SELECT * FROM transfers
QUALIFY row_number() OVER (PARTITION BY transfer_id ORDER BY ingested_at DESC) = 1
