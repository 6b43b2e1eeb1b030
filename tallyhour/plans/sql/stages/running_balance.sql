SELECT partner, t, kind, coalesce(sum(delta), 0) AS delta,
       sum(sum(delta)) OVER (PARTITION BY partner ORDER BY t, kind) AS balance
FROM ${ledger_events}
GROUP BY partner, t, kind
