-- uses: business_impact_scenarios, arm_summary, guardrail_verdicts
-- Decision flags and recommendation text per experiment with a projection.
WITH point AS (
  SELECT experiment_id, net_benefit, break_even_uplift_pp FROM business_impact_scenarios WHERE scenario = 'point'
),
upper AS (
  SELECT experiment_id, effect AS ci_upper FROM business_impact_scenarios WHERE scenario = 'upper'
),
control AS (
  SELECT experiment_id, conversions / users AS p_a FROM arm_summary WHERE variant = 'A'
),
guard AS (
  SELECT experiment_id, bool_or(data_availability = 'missing') AS any_missing FROM guardrail_readings GROUP BY 1
),
breach AS (
  SELECT experiment_id, bool_or(assessment = 'Threshold breached') AS any_breached FROM guardrail_verdicts GROUP BY 1
)
SELECT p.experiment_id,
       coalesce(p.net_benefit > 0, false) AS economically_attractive,
       coalesce(u.ci_upper < 0, false) AS upper_bound_negative,
       coalesce(p.break_even_uplift_pp > 100 * (1 - c.p_a), false) AS break_even_above_feasible,
       g.any_missing IS NOT NULL AS guardrails_evaluated,
       coalesce(g.any_missing, false) AS guardrails_missing,
       coalesce(b.any_breached, false) AS guardrails_breached,
       'No full rollout recommended: '
         || CASE WHEN coalesce(p.net_benefit < 0, false) THEN 'negative financial projection; '
                 ELSE 'financial assumptions require validation; ' END
         || CASE WHEN coalesce(g.any_missing, false) THEN 'guardrails not measured; '
                 ELSE 'guardrails require review; ' END
         || 'validity and instrumentation require review.' AS recommendation
FROM point p
LEFT JOIN upper u USING (experiment_id)
LEFT JOIN control c USING (experiment_id)
LEFT JOIN guard g USING (experiment_id)
LEFT JOIN breach b USING (experiment_id)
