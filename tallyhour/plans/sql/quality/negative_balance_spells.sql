-- The negative steps of one spell are those that share their next step at or above zero.
WITH steps AS ${holder_steps}
SELECT low.address, min(low.t) AS started_at, recovered.t AS ended_at, min(low.balance) AS lowest_balance
FROM (FROM steps WHERE balance < 0) low
ASOF LEFT JOIN (FROM steps WHERE balance >= 0) recovered ON recovered.address = low.address AND low.t < recovered.t
GROUP BY low.address, recovered.t
