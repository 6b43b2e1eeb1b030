-- Each address's change and resulting balance at every instant of the reported weeks at which it has a flow.
SELECT address, t, coalesce(sum(delta), 0) AS delta,
       coalesce(sum(sum(delta)) OVER (PARTITION BY address ORDER BY t), 0) AS balance
FROM (
    SELECT address, block_time AS t, delta FROM ${legs}
    WHERE token_symbol = 'PEGD' AND block_time >= '2026-01-12' AND block_time < '2026-04-06'
    UNION ALL
    SELECT address, TIMESTAMPTZ '2026-01-12', balance FROM ${token_snapshots}
    WHERE day = '2026-01-11' AND address IS NOT NULL
)
GROUP BY address, t
