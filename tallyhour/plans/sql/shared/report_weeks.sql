-- The Monday of each of the twelve completed weeks.
SELECT DISTINCT week_start FROM ${report_hours}
