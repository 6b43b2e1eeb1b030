WITH hours AS ${hourly_accruals},
pairs AS (
    SELECT date_trunc('week', this.hr)::DATE AS week_start, this.partner,
           this.boost_hour + earlier.boost_hour IS NOT NULL AS complete,
           (this.balance - earlier.balance) * earlier.ssr_apy / 8760 AS by_balance,
           this.balance * (this.ssr_apy - earlier.ssr_apy) / 8760 AS by_rate
    FROM hours this JOIN hours earlier ON earlier.partner = this.partner AND earlier.hr = this.hr - INTERVAL 168 HOUR
)
SELECT week_start, partner, count(*) FILTER (complete) AS hours_compared,
       round(sum(by_balance) FILTER (complete), 2) AS balance_effect,
       round(sum(by_rate) FILTER (complete), 2) AS rate_effect
FROM pairs
GROUP BY ALL
