-- uses: arm_summary, exposure_validation
-- Users per arm to detect a 0.02 absolute lift over each experiment's observed control rate,
-- alpha 0.05 two-sided and power 0.8: the z sum is 1.9599639845400536 + 0.8416212335729144.
WITH base AS (
  SELECT a.experiment_id, a.conversions / a.users AS baseline_rate
  FROM arm_summary a JOIN exposure_validation v USING (experiment_id)
  WHERE v.has_both_arms AND a.variant = 'A'
),
h AS (
  SELECT *, baseline_rate + 0.02 AS target_rate,
         CASE WHEN baseline_rate + 0.02 <= 1
              THEN abs(2 * asin(sqrt(baseline_rate + 0.02)) - 2 * asin(sqrt(baseline_rate))) END AS cohens_h
  FROM base
)
SELECT experiment_id, baseline_rate, target_rate, cohens_h,
       CASE WHEN cohens_h > 0
            THEN ceil(2 * ((1.9599639845400536 + 0.8416212335729144) / cohens_h) ** 2) END::BIGINT AS users_per_arm
FROM h
