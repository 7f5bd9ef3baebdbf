-- Lifetime metrics per person.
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
customer_metrics AS (
  SELECT customer_unique_id,
         min(order_purchase_date) AS first_order_date, max(order_purchase_date) AS last_order_date,
         count(*)::BIGINT AS order_count,
         count(*) FILTER (WHERE order_status = 'delivered')::BIGINT AS delivered_order_count,
         count(*) FILTER (WHERE total_payment_value IS NULL)::BIGINT AS orders_missing_payment,
         sum(total_payment_value) AS total_spend, avg(total_payment_value) AS average_order_value,
         sum(merchandise_value) AS total_merchandise_value, sum(freight_value) AS total_freight_value,
         CASE WHEN count(*) > 1 THEN 'Repeat Customer' ELSE 'One-time Customer' END AS customer_type
  FROM order_facts WHERE customer_unique_id IS NOT NULL GROUP BY 1
)
SELECT * FROM customer_metrics
