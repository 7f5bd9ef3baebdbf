-- Users, conversions and rate per experiment and arm over clean rows.
WITH arms AS (
  SELECT experiment_id, list(variant) AS planned FROM arm_plans GROUP BY 1
),
flagged AS (
  SELECT e.experiment_id, e.user_id, e.variant, e.converted,
         coalesce(e.user_id IS NOT NULL AND regexp_matches(e.user_id, '[^\s]'), false) AS user_ok,
         coalesce(e.user_id IS NOT NULL AND regexp_matches(e.user_id, '[^\s]')
           AND e.variant IS NOT NULL AND e.converted IS NOT NULL
           AND list_contains(coalesce(a.planned, ['A', 'B']), e.variant)
           AND e.converted IN (0.0, 1.0), false) AS row_ok
  FROM exposures e LEFT JOIN arms a USING (experiment_id)
),
groups AS (
  SELECT experiment_id, user_id, count(*) AS n, count(*) FILTER (WHERE NOT row_ok) AS n_invalid,
         bool_or(user_ok) AS user_ok, max(variant) AS variant, max(converted) AS converted
  FROM flagged GROUP BY ALL
),
classified AS (
  SELECT *, user_ok AND n > 1 AS repeated,
         CASE WHEN user_ok AND n > 1 THEN n ELSE n_invalid END AS bad,
         NOT (user_ok AND n > 1) AND n_invalid = 0 AS clean
  FROM groups
)
SELECT experiment_id, variant, count(*)::BIGINT AS users,
       count(*) FILTER (WHERE converted = 1.0)::BIGINT AS conversions,
       count(*) FILTER (WHERE converted = 1.0) / count(*) AS conversion_rate
FROM classified WHERE clean GROUP BY 1, 2
