SELECT week_start, partner, depositor, weight / sum(weight) OVER (PARTITION BY week_start, partner) AS share,
       share * boost AS allocated
FROM ${depositor_weights} JOIN ${weekly_payouts} USING (week_start, partner)
