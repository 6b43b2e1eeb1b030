SELECT * FROM ${hourly_balances} b
WHERE EXISTS (
    FROM memberships m WHERE m.partner = b.partner AND hr >= valid_from AND hr < coalesce(valid_to, 'infinity')
)
