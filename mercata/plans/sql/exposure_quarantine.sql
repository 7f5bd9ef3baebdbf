-- Bad exposure rows with the first rule they break: a NULL field, a blank user, a repeated user,
-- an outcome other than 0 or 1, a variant outside the plan (A and B without a plan).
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
repeated AS (
  SELECT experiment_id, user_id FROM flagged WHERE user_ok GROUP BY 1, 2 HAVING count(*) > 1
),
reasoned AS (
  SELECT f.experiment_id, f.user_id, f.variant, f.converted,
         CASE WHEN f.user_id IS NULL OR f.variant IS NULL OR f.converted IS NULL THEN 'null_field'
              WHEN NOT f.user_ok THEN 'blank_user'
              WHEN r.user_id IS NOT NULL THEN 'repeated_user'
              WHEN NOT f.row_ok AND NOT f.converted IN (0.0, 1.0) THEN 'invalid_outcome'
              WHEN NOT f.row_ok THEN 'invalid_variant'
         END AS reason
  FROM flagged f LEFT JOIN repeated r ON f.experiment_id = r.experiment_id AND f.user_id = r.user_id
)
SELECT * FROM reasoned WHERE reason IS NOT NULL
