-- Ten categories with the highest delivered merchandise value.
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
),
per_category AS (SELECT product_category_name, sum(price) AS merchandise_value FROM delivered GROUP BY 1)
SELECT row_number() OVER (ORDER BY merchandise_value DESC, product_category_name ASC)::INTEGER AS rank,
       product_category_name, merchandise_value
FROM per_category WHERE product_category_name IS NOT NULL AND merchandise_value IS NOT NULL
ORDER BY rank LIMIT 10
