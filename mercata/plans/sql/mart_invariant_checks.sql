-- uses: cohort_retention, repeat_behavior
-- Offending rows per internal invariant of the retention grid and the repeat-behaviour mart (cutoff 2018-08-31).
WITH grain AS (
  SELECT count(*) AS n FROM cohort_retention GROUP BY cohort_month, activity_month
),
checks AS (
  SELECT 'rate_in_range' AS invariant,
         count(*) FILTER (WHERE retention_rate IS NOT NULL AND NOT retention_rate BETWEEN 0 AND 1) AS violations
  FROM cohort_retention
  UNION ALL
  SELECT 'age_zero_full',
         count(*) FILTER (WHERE months_since_first_purchase = 0 AND retention_rate IS DISTINCT FROM 1.0)
  FROM cohort_retention
  UNION ALL
  SELECT 'age_consistent',
         count(*) FILTER (WHERE months_since_first_purchase IS DISTINCT FROM
           (year(activity_month) - year(cohort_month)) * 12 + month(activity_month) - month(cohort_month))
  FROM cohort_retention
  UNION ALL
  SELECT 'grain_unique', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM grain
  UNION ALL
  SELECT 'segment_consistent',
         count(*) FILTER (WHERE customer_segment IS DISTINCT FROM
             CASE WHEN active_month_count_through_cutoff >= 2 THEN 'Cross-month repeat'
                  WHEN total_delivered_orders_through_cutoff >= 2 THEN 'Same-month repeat only'
                  ELSE 'Single-purchase' END
           OR is_repeat_purchaser IS DISTINCT FROM (total_delivered_orders_through_cutoff >= 2)
           OR has_returned_later_month IS DISTINCT FROM (active_month_count_through_cutoff >= 2))
  FROM repeat_behavior
  UNION ALL
  SELECT 'three_month_null_logic',
         count(*) FILTER (WHERE (has_returned_within_3_months IS NULL)
           <> NOT coalesce(last_day(cohort_month + INTERVAL 3 MONTH) <= DATE '2018-08-31', false))
  FROM repeat_behavior
  UNION ALL
  SELECT 'months_le_orders',
         count(*) FILTER (WHERE active_month_count_through_cutoff > total_delivered_orders_through_cutoff)
  FROM repeat_behavior
)
SELECT invariant, violations::BIGINT AS violations FROM checks
