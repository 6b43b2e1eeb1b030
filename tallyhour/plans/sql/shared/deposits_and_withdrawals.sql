-- Deposits have a positive delta and withdrawals a negative one.
SELECT * RENAME (outsider AS address) FROM ${outside_moves} WHERE amount > 0
