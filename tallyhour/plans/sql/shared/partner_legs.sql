-- The sides of the token's transfers that belong to a partner.
SELECT * FROM ${legs} JOIN registry ON address = lookup_address WHERE token_symbol = 'PEGD'
