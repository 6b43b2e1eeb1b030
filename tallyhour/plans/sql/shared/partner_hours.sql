-- Every partner at every reported hour start.
SELECT partner, unnest((SELECT list(hr) FROM ${report_hours})) AS hr
FROM (SELECT DISTINCT partner FROM registry)
