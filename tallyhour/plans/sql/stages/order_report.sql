FROM ${weekly_payouts}
