-- Guardrail deterioration and verdict per experiment and metric.
WITH d AS (
  SELECT experiment_id, guardrail_metric, max_tolerable_deterioration AS lim,
         CASE WHEN data_availability = 'available' AND control_value IS NOT NULL AND treatment_value IS NOT NULL
              THEN CASE direction WHEN 'lower-is-better' THEN treatment_value - control_value
                                  WHEN 'higher-is-better' THEN control_value - treatment_value END
         END AS deterioration
  FROM guardrail_readings
)
SELECT experiment_id, guardrail_metric, deterioration,
       CASE WHEN deterioration IS NULL THEN 'Insufficient data'
            WHEN deterioration <= lim OR abs(deterioration - lim) <= 1e-12 * greatest(abs(deterioration), abs(lim))
              THEN 'Within specified threshold'
            ELSE 'Threshold breached' END AS assessment
FROM d
