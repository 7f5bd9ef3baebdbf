-- uses: arm_summary, exposure_validation
-- Point, lower and upper financial projections per experiment with a business case.
-- 1.9599639845400536 is the standard normal 97.5% quantile (95% two-sided Wilson intervals).
WITH counts AS (
  SELECT a.experiment_id,
         sum(users) FILTER (WHERE variant = 'A') AS n_a, sum(conversions) FILTER (WHERE variant = 'A') AS c_a,
         sum(users) FILTER (WHERE variant = 'B') AS n_b, sum(conversions) FILTER (WHERE variant = 'B') AS c_b
  FROM arm_summary a JOIN exposure_validation v USING (experiment_id)
  WHERE v.has_both_arms AND variant IN ('A', 'B')
  GROUP BY 1
),
wilson AS (
  SELECT *, c_a / n_a AS p_a, c_b / n_b AS p_b, 1.9599639845400536 AS z FROM counts
),
bounds AS (
  SELECT *,
    (p_a + z * z / (2 * n_a)) / (1 + z * z / n_a) - z * sqrt(p_a * (1 - p_a) / n_a + z * z / (4 * n_a * n_a)) / (1 + z * z / n_a) AS lo_a,
    (p_a + z * z / (2 * n_a)) / (1 + z * z / n_a) + z * sqrt(p_a * (1 - p_a) / n_a + z * z / (4 * n_a * n_a)) / (1 + z * z / n_a) AS hi_a,
    (p_b + z * z / (2 * n_b)) / (1 + z * z / n_b) - z * sqrt(p_b * (1 - p_b) / n_b + z * z / (4 * n_b * n_b)) / (1 + z * z / n_b) AS lo_b,
    (p_b + z * z / (2 * n_b)) / (1 + z * z / n_b) + z * sqrt(p_b * (1 - p_b) / n_b + z * z / (4 * n_b * n_b)) / (1 + z * z / n_b) AS hi_b
  FROM wilson
),
effects AS (
  SELECT experiment_id, 'point' AS scenario, p_b - p_a AS effect FROM bounds
  UNION ALL
  SELECT experiment_id, 'lower', (p_b - p_a) - sqrt((p_b - lo_b) ** 2 + (hi_a - p_a) ** 2) FROM bounds
  UNION ALL
  SELECT experiment_id, 'upper', (p_b - p_a) + sqrt((hi_b - p_b) ** 2 + (p_a - lo_a) ** 2) FROM bounds
)
SELECT e.experiment_id, e.scenario, e.effect,
       x.exposed_users * e.effect AS incremental_conversions,
       x.exposed_users * e.effect * x.value_per_conversion AS contribution,
       x.implementation_cost + x.ongoing_costs AS total_cost,
       x.exposed_users * e.effect * x.value_per_conversion - (x.implementation_cost + x.ongoing_costs) AS net_benefit,
       100 * (x.implementation_cost + x.ongoing_costs) / nullif(x.exposed_users * x.value_per_conversion, 0)
         AS break_even_uplift_pp
FROM effects e JOIN experiment_economics x USING (experiment_id)
