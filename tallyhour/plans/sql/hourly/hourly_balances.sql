SELECT grid.partner, hr, coalesce(balance, 0) AS balance
FROM ${partner_hours} grid ASOF LEFT JOIN ${partner_steps} s ON s.partner = grid.partner AND hr >= t
