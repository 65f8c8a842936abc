-- What was paid, earned and left deferred in each month, when a cost is earned evenly over the time it bought.
-- uses: registration_periods
WITH entries AS (
    SELECT *, lag(end_time) OVER (PARTITION BY labelhash ORDER BY start_time, log_index, transaction_hash) AS previous
    FROM registration_periods
), terms AS (
    SELECT cost, eth_usd_rate, date_trunc('month', timezone('UTC', start_time)) AS paid, epoch(end_time) AS ends,
           epoch(CASE WHEN event = 'renewed' AND previous > start_time THEN previous ELSE start_time END) AS begins
    FROM entries
    WHERE cost > 0
), months AS (
    SELECT month, epoch(month) AS opens, epoch(month + INTERVAL 1 MONTH) AS closes
    FROM (SELECT unnest(generate_series(min(paid), max(paid), INTERVAL 1 MONTH)) AS month FROM terms)
), shares AS (
    SELECT month, paid, cost, eth_usd_rate,
           CASE WHEN ends > begins THEN greatest(least(ends, closes) - greatest(begins, opens), 0) / (ends - begins)
                ELSE (month = paid)::INTEGER END AS earned,
           CASE WHEN ends > begins THEN greatest(ends - greatest(begins, closes), 0) / (ends - begins)
                ELSE 0 END AS unearned
    FROM months JOIN terms ON paid <= month
)
SELECT month::DATE AS month, coalesce(sum(cost) FILTER (WHERE paid = month), 0) AS paid_eth,
       sum(cost * earned) AS earned_eth, coalesce(sum(cost * earned * eth_usd_rate), 0) AS earned_usd,
       sum(cost * unearned) AS deferred_eth
FROM shares
GROUP BY month
