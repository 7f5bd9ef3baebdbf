WITH paid AS (
    SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id
), placed AS (
    SELECT order_id, customer_unique_id, paid, customer_state AS state,
           lower(strip_accents(trim(regexp_replace(customer_city, '\s+', ' ', 'g')))) AS city
    FROM shop_orders JOIN buyer_accounts USING (customer_id) LEFT JOIN paid USING (order_id)
    WHERE order_status = 'delivered'
), shops AS (
    SELECT seller_id, seller_state AS state, lower(strip_accents(trim(regexp_replace(seller_city, '\s+', ' ', 'g')))) AS city
    FROM merchants
), near AS (
    SELECT DISTINCT order_id, state, city FROM order_lines JOIN shops USING (seller_id)
), demand AS (
    SELECT p.state, p.city, count(DISTINCT customer_unique_id) AS customers, count(*) AS delivered_orders,
           sum(paid) AS delivered_revenue, count(n.order_id) AS local_orders
    FROM placed p LEFT JOIN near n ON n.order_id = p.order_id AND n.state = p.state AND n.city = p.city
    GROUP BY p.state, p.city
), supply AS (SELECT state, city, count(*) AS sellers FROM shops GROUP BY state, city)
SELECT state, city, coalesce(customers, 0) AS customers, coalesce(delivered_orders, 0) AS delivered_orders, delivered_revenue,
       coalesce(sellers, 0) AS sellers, coalesce(local_orders, 0) AS local_orders
FROM demand FULL JOIN supply USING (state, city)
