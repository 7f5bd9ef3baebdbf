-- uses: cohort_retention, customer_cohorts
-- Cohorts whose retention grid is incomplete to 2018-08 or whose size differs from their members.
-- A cohort after the cutoff is expected to be absent from the grid: both expected values are NULL.
WITH grid AS (
  SELECT cohort_month, count(*)::BIGINT AS actual_months,
         CASE WHEN min(cohort_size) = max(cohort_size) THEN min(cohort_size) END::BIGINT AS actual_size
  FROM cohort_retention GROUP BY 1
),
expected AS (
  SELECT cohort_month,
         CASE WHEN cohort_month <= DATE '2018-08-01'
              THEN (2018 - year(cohort_month)) * 12 + 8 - month(cohort_month) + 1 END::BIGINT AS expected_months,
         CASE WHEN cohort_month <= DATE '2018-08-01' THEN count(*) END::BIGINT AS expected_size
  FROM customer_cohorts GROUP BY 1
)
SELECT coalesce(e.cohort_month, g.cohort_month) AS cohort_month,
       e.expected_months, g.actual_months, e.expected_size, g.actual_size
FROM expected e FULL OUTER JOIN grid g ON e.cohort_month = g.cohort_month
WHERE e.expected_months IS DISTINCT FROM g.actual_months
   OR e.expected_size IS DISTINCT FROM g.actual_size
