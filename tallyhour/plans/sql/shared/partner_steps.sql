-- Each partner's balance after every instant of the reported weeks at which it has a flow.
SELECT partner, t, sum(sum(delta)) OVER (PARTITION BY partner ORDER BY t) AS balance
FROM ${holder_steps} JOIN registry ON address = lookup_address
GROUP BY partner, t
