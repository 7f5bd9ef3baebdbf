-- uses: repeat_behavior
-- Persons whose repeat-behaviour mart values differ from a recomputation straight from the order rows
-- (delivered, non-blank person, purchased up to 2018-08-31); the first differing field is named.
WITH orders AS (
  SELECT DISTINCT c.customer_unique_id, o.order_id,
         date_trunc('month', CAST(timezone('UTC', o.order_purchase_timestamp) AS DATE))::DATE AS purchase_month
  FROM shop_orders o JOIN buyer_accounts c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
    AND c.customer_unique_id IS NOT NULL AND regexp_matches(c.customer_unique_id, '[^\s]')
    AND CAST(timezone('UTC', o.order_purchase_timestamp) AS DATE) <= DATE '2018-08-31'
),
firsts AS (
  SELECT customer_unique_id, min(purchase_month) AS cohort_month,
         count(DISTINCT order_id)::BIGINT AS orders, count(DISTINCT purchase_month)::BIGINT AS months
  FROM orders GROUP BY 1
),
recomputed AS (
  SELECT f.customer_unique_id, f.cohort_month, f.orders, f.months,
         CASE WHEN last_day(f.cohort_month + INTERVAL 3 MONTH) <= DATE '2018-08-31'
              THEN EXISTS (SELECT 1 FROM orders o
                           WHERE o.customer_unique_id = f.customer_unique_id
                             AND o.purchase_month > f.cohort_month
                             AND o.purchase_month <= f.cohort_month + INTERVAL 3 MONTH) END AS within_3
  FROM firsts f
)
SELECT coalesce(m.customer_unique_id, r.customer_unique_id) AS customer_unique_id,
       CASE WHEN m.customer_unique_id IS NULL OR r.customer_unique_id IS NULL THEN 'missing'
            WHEN m.cohort_month IS DISTINCT FROM r.cohort_month THEN 'cohort_month'
            WHEN m.total_delivered_orders_through_cutoff IS DISTINCT FROM r.orders
              THEN 'total_delivered_orders_through_cutoff'
            WHEN m.active_month_count_through_cutoff IS DISTINCT FROM r.months THEN 'active_month_count_through_cutoff'
            WHEN m.has_returned_within_3_months IS DISTINCT FROM r.within_3 THEN 'has_returned_within_3_months'
       END AS mismatch
FROM repeat_behavior m FULL OUTER JOIN recomputed r ON m.customer_unique_id = r.customer_unique_id
WHERE m.customer_unique_id IS NULL OR r.customer_unique_id IS NULL
   OR m.cohort_month IS DISTINCT FROM r.cohort_month
   OR m.total_delivered_orders_through_cutoff IS DISTINCT FROM r.orders
   OR m.active_month_count_through_cutoff IS DISTINCT FROM r.months
   OR m.has_returned_within_3_months IS DISTINCT FROM r.within_3
