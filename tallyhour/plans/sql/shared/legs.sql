-- Both sides of every transfer row that have an owner, with the exact signed amount.
SELECT * FROM (
    SELECT *, to_owner AS address, amount::DECIMAL(28, 6) AS delta FROM transfers
    UNION ALL
    SELECT *, from_owner, -amount::DECIMAL(28, 6) FROM transfers
)
WHERE address IS NOT NULL
