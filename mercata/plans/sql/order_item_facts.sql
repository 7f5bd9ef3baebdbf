-- Order line fact table: distinct lines with their order's status, purchase time and person.
SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, c.customer_unique_id, o.order_status,
       o.order_purchase_timestamp, l.shipping_limit_date, l.price, l.freight_value,
       l.price + l.freight_value AS item_total_value
FROM (SELECT DISTINCT * FROM order_lines) l
LEFT JOIN shop_orders o ON l.order_id = o.order_id
LEFT JOIN buyer_accounts c ON o.customer_id = c.customer_id
