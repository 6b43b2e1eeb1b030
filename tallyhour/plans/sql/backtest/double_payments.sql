SELECT payment_id,
       first(payment_id) OVER (
           PARTITION BY week_start, partner, recipient, paid ORDER BY paid_at, payment_id
       ) AS original_id,
       week_start, partner, recipient, paid
FROM ${instalments}
WHERE recipient IS NOT NULL AND paid > 0
QUALIFY payment_id != original_id
