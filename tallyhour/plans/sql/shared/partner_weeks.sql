-- Every partner in every reported week.
SELECT DISTINCT partner, date_trunc('week', hr)::DATE AS week_start FROM ${partner_hours}
