-- Revenue per month, event and price tier.
-- uses: registration_periods
SELECT date_trunc('month', timezone('UTC', start_time))::DATE AS month, event,
       base_cost_usd_per_year::INTEGER AS usd_per_year, count(*) AS periods,
       count(DISTINCT labelhash) AS names, count(*) - count(eth_usd_rate) AS unpriced,
       coalesce(sum(cost), 0) AS cost_eth, coalesce(sum(cost * eth_usd_rate), 0) AS cost_usd,
       coalesce(sum(premium_usd), 0) AS premium_usd
FROM registration_periods
GROUP BY ALL
