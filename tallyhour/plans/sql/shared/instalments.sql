-- Each payment once, in exact cents.
SELECT DISTINCT * REPLACE (paid::DECIMAL(28, 2) AS paid) FROM payments
