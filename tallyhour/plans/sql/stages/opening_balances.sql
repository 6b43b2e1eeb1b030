SELECT partner, TIMESTAMPTZ '2026-01-12' AS opened_at,
       (SELECT coalesce(sum(balance), 0) FROM ${token_snapshots} s
        WHERE s.partner = p.partner AND day = '2026-01-11') AS anchor_balance
FROM (SELECT DISTINCT partner FROM registry) p
