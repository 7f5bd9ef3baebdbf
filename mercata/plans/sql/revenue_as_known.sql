WITH paid AS (
    SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id
), delivered AS (
    SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS order_month,
           CAST(order_delivered_customer_date AS DATE) AS known, paid
    FROM shop_orders LEFT JOIN paid USING (order_id)
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
      AND order_purchase_timestamp < TIMESTAMP '2018-09-01'
), ends AS (
    SELECT DISTINCT order_month, last_day(CAST(day AS DATE)) AS known_at
    FROM delivered, unnest(generate_series(order_month, DATE '2018-08-01', INTERVAL 1 MONTH)) AS months(day)
)
SELECT order_month, known_at, count_if(known <= known_at) AS delivered_orders,
       sum(paid) FILTER (known <= known_at) AS delivered_revenue, count_if(known <= known_at) / count(*) AS order_share
FROM ends JOIN delivered USING (order_month)
GROUP BY order_month, known_at
