-- Repeat purchase behaviour per person through 2018-08-31.
WITH items AS (
  SELECT order_id,
         count(*)::BIGINT AS item_count,
         count(DISTINCT product_id)::BIGINT AS distinct_product_count,
         count(DISTINCT seller_id)::BIGINT AS distinct_seller_count,
         sum(price) AS merchandise_value,
         sum(freight_value) AS freight_value,
         sum(price + freight_value) AS total_item_value
  FROM (SELECT DISTINCT * FROM order_lines) AS l
  GROUP BY order_id
), pays AS (
  SELECT order_id,
         sum(payment_value) AS total_payment_value,
         count(*)::BIGINT AS payment_record_count,
         max(payment_installments)::BIGINT AS max_payment_installments,
         count(DISTINCT payment_type)::BIGINT AS payment_type_count,
         (array_agg(payment_type ORDER BY payment_value DESC NULLS LAST, payment_sequential ASC,
                    payment_type DESC NULLS LAST))[1] AS primary_payment_type
  FROM (SELECT DISTINCT * FROM order_payments) AS p
  GROUP BY order_id
),
order_facts AS (
SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
       o.order_status, o.order_purchase_timestamp, o.order_approved_at, o.order_delivered_carrier_date,
       o.order_delivered_customer_date, o.order_estimated_delivery_date,
       CAST(timezone('UTC', o.order_purchase_timestamp) AS DATE) AS order_purchase_date,
       CAST(trunc((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0) AS BIGINT) AS delivery_days,
       CAST(trunc((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date)) / 86400000000.0) AS BIGINT) AS delivery_delay_days,
       i.item_count, i.distinct_product_count, i.distinct_seller_count, i.merchandise_value,
       i.freight_value, i.total_item_value,
       p.total_payment_value, p.payment_record_count, p.max_payment_installments, p.payment_type_count,
       p.primary_payment_type,
       p.total_payment_value - i.total_item_value AS payment_item_difference
FROM shop_orders o
LEFT JOIN buyer_accounts c ON o.customer_id = c.customer_id
LEFT JOIN items i ON o.order_id = i.order_id
LEFT JOIN pays p ON o.order_id = p.order_id
),
activity AS (
  SELECT customer_unique_id, date_trunc('month', order_purchase_date)::DATE AS activity_month,
         count(DISTINCT order_id)::BIGINT AS delivered_order_count
  FROM order_facts
  WHERE order_status = 'delivered' AND order_purchase_date IS NOT NULL
    AND customer_unique_id IS NOT NULL AND regexp_matches(customer_unique_id, '[^\s]')
  GROUP BY 1, 2
),
cohorts AS (
  SELECT customer_unique_id, min(activity_month) AS cohort_month,
         sum(delivered_order_count)::BIGINT AS total_delivered_orders,
         count(DISTINCT activity_month)::BIGINT AS active_month_count
  FROM activity GROUP BY 1
),
aged AS (
  SELECT a.*, c.cohort_month,
         (year(a.activity_month) - year(c.cohort_month)) * 12 + month(a.activity_month) - month(c.cohort_month) AS age
  FROM activity a JOIN cohorts c USING (customer_unique_id)
  WHERE c.cohort_month <= DATE '2018-08-31' AND a.activity_month <= DATE '2018-08-31'
),
per_person AS (
  SELECT customer_unique_id, min(cohort_month) AS cohort_month,
         sum(delivered_order_count)::BIGINT AS orders, count(*)::BIGINT AS months,
         bool_or(age BETWEEN 1 AND 3) AS any_return, min(CASE WHEN age > 0 THEN age END)::BIGINT AS first_age
  FROM aged GROUP BY 1
),
repeat_behavior AS (
  SELECT customer_unique_id, cohort_month,
         orders AS total_delivered_orders_through_cutoff,
         months AS active_month_count_through_cutoff,
         orders >= 2 AS is_repeat_purchaser,
         months >= 2 AS has_returned_later_month,
         CASE WHEN last_day(cohort_month + INTERVAL 3 MONTH) <= DATE '2018-08-31' THEN any_return END
           AS has_returned_within_3_months,
         first_age AS first_return_month_age,
         last_day(cohort_month + INTERVAL 3 MONTH) <= DATE '2018-08-31' AS has_complete_3_month_followup,
         CASE WHEN months >= 2 THEN 'Cross-month repeat'
              WHEN orders >= 2 THEN 'Same-month repeat only'
              ELSE 'Single-purchase' END AS customer_segment
  FROM per_person
)
SELECT * FROM repeat_behavior
