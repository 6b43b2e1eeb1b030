-- The detour through a decimal makes exact halves of a cent go away from zero.
SELECT week_start, partner, round(COLUMNS('avg_balance|boost|bonus')::DECIMAL(38, 8), 2)
FROM ${flat_bonus}
