-- Categories and seller states with at least one delivered line.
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
SELECT DISTINCT 'category' AS dimension, product_category_name AS member FROM delivered
WHERE product_category_name IS NOT NULL
UNION
SELECT DISTINCT 'seller_state', seller_state FROM delivered WHERE seller_state IS NOT NULL
