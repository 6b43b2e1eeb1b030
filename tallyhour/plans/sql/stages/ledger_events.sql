SELECT partner, opened_at AS t, 0 AS kind, anchor_balance AS delta FROM ${opening_balances}
UNION ALL
SELECT partner, block_time, 1, delta::DECIMAL(28, 6) FROM ${attribute_transfers}
UNION ALL
SELECT partner, hr, 2, 0 FROM ${partner_hours}
