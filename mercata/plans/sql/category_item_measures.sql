-- Delivered line measures per product category.
WITH item_facts AS (
  SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, c.customer_unique_id, o.order_status,
         l.price, l.freight_value, l.price + l.freight_value AS item_total_value
  FROM (SELECT DISTINCT * FROM order_lines) l
  LEFT JOIN shop_orders o ON l.order_id = o.order_id
  LEFT JOIN buyer_accounts c ON o.customer_id = c.customer_id
),
delivered AS (
  SELECT i.*, p.product_category_name, s.seller_state
  FROM item_facts i
  LEFT JOIN catalog_products p ON i.product_id = p.product_id
  LEFT JOIN merchants s ON i.seller_id = s.seller_id
  WHERE i.order_status = 'delivered'
)
SELECT product_category_name, sum(price) AS merchandise_value, sum(freight_value) AS freight_value,
       sum(item_total_value) AS item_total_value, count(*)::BIGINT AS item_rows,
       count(DISTINCT order_id)::BIGINT AS distinct_orders,
       count(DISTINCT customer_unique_id)::BIGINT AS distinct_customers,
       count(DISTINCT product_id)::BIGINT AS distinct_products,
       count(DISTINCT seller_id)::BIGINT AS distinct_sellers,
       sum(price) / nullif(count(*), 0) AS avg_item_price,
       sum(freight_value) / nullif(sum(item_total_value), 0) AS freight_share
FROM delivered GROUP BY 1
