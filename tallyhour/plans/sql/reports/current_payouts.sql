SELECT partner, round(COLUMNS(* EXCLUDE (partner, current_week_hours))::DECIMAL(38, 8), 2), current_week_hours
FROM ${pivot_periods}
