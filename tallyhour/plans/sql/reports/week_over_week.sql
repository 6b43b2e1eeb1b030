WITH weeks AS ${weekly_payouts}
SELECT this.week_start, this.partner, this.avg_balance, this.boost,
       this.avg_balance - earlier.avg_balance AS balance_change, this.boost - earlier.boost AS boost_change,
       100 * balance_change / nullif(abs(earlier.avg_balance), 0) AS balance_change_pct
FROM weeks this LEFT JOIN weeks earlier ON earlier.partner = this.partner AND earlier.week_start = this.week_start - 7
