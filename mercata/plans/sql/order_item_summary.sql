-- Per-order summary of distinct order lines.
SELECT order_id,
       count(*)::BIGINT AS item_count,
       count(DISTINCT product_id)::BIGINT AS distinct_product_count,
       count(DISTINCT seller_id)::BIGINT AS distinct_seller_count,
       sum(price) AS merchandise_value,
       sum(freight_value) AS freight_value,
       sum(price + freight_value) AS total_item_value
FROM (SELECT DISTINCT * FROM order_lines) AS l
GROUP BY order_id
