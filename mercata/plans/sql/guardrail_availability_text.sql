-- Availability text block per experiment.
SELECT experiment_id,
       string_agg(guardrail_metric || ': ' || CASE WHEN data_availability = 'missing' THEN 'Not measured'
                                                   ELSE data_availability END, chr(10)
                  ORDER BY guardrail_metric COLLATE "binary")
         || chr(10) || 'Descriptive checks only; missing data cannot establish safety.' AS availability_text
FROM guardrail_readings GROUP BY 1
