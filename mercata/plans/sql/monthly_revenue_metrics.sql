-- Monthly revenue metrics with previous-month values and growth.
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
monthly AS (
  SELECT date_trunc('month', order_purchase_date)::DATE AS order_month,
         count(*)::BIGINT AS order_count,
         count(*) FILTER (WHERE order_status = 'delivered')::BIGINT AS delivered_order_count,
         count(DISTINCT customer_unique_id)::BIGINT AS unique_customers,
         sum(total_payment_value) FILTER (WHERE order_status = 'delivered') AS delivered_revenue,
         avg(total_payment_value) FILTER (WHERE order_status = 'delivered') AS delivered_average_order_value,
         sum(merchandise_value) FILTER (WHERE order_status = 'delivered') AS delivered_merchandise_value,
         sum(freight_value) FILTER (WHERE order_status = 'delivered') AS delivered_freight_value
  FROM order_facts GROUP BY 1
)
SELECT order_month, order_count, delivered_order_count, unique_customers, delivered_revenue,
       delivered_average_order_value, delivered_merchandise_value, delivered_freight_value,
       previous_order_month, previous_month_revenue, previous_month_order_count,
       CASE WHEN previous_month_revenue IS NOT NULL
             AND (year(order_month) - year(previous_order_month)) * 12 + month(order_month) - month(previous_order_month) = 1
            THEN round((delivered_revenue - previous_month_revenue) / nullif(previous_month_revenue, 0) * 100, 2) END
         AS revenue_growth_pct,
       CASE WHEN previous_month_order_count IS NOT NULL
             AND (year(order_month) - year(previous_order_month)) * 12 + month(order_month) - month(previous_order_month) = 1
            THEN round((order_count - previous_month_order_count) / nullif(previous_month_order_count, 0) * 100, 2) END
         AS order_growth_pct
FROM (
  SELECT *, lag(order_month) OVER w AS previous_order_month,
         lag(delivered_revenue) OVER w AS previous_month_revenue,
         lag(order_count) OVER w AS previous_month_order_count
  FROM monthly WINDOW w AS (ORDER BY order_month)
) t
