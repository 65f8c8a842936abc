-- The renewed share of the spells that were due by 2025-07-01, per month of opening.
-- uses: registration_spells
SELECT date_trunc('month', timezone('UTC', started_at))::DATE AS cohort_month, opened_by, count(*) AS spells,
       count(*) FILTER (is_due) AS due, count(*) FILTER (is_due AND renewals > 0) AS renewed,
       renewed / nullif(due, 0) AS renewal_rate
FROM (SELECT *, first_end_time <= '2025-04-02 00:00:00+00' AS is_due FROM registration_spells)
GROUP BY 1, 2
