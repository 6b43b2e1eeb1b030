SELECT week_start, partner,
       if(partner IN (SELECT partner FROM registry), 'not_member', 'unknown_partner') AS reason,
       count(*) AS n_payments, sum(paid) AS paid
FROM ${instalments} i
WHERE partner != 'residual' AND NOT EXISTS (
    FROM memberships m JOIN registry USING (partner)
    WHERE m.partner = i.partner
      AND greatest(valid_from, week_start::TIMESTAMPTZ) < least(valid_to, (week_start + 7)::TIMESTAMPTZ)
)
GROUP BY week_start, partner
