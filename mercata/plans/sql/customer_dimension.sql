-- One row per person with the account of their latest order (ties: greatest order id).
SELECT customer_unique_id, customer_id AS latest_customer_id, customer_city, customer_state
FROM (
  SELECT c.customer_unique_id, c.customer_id, c.customer_city, c.customer_state,
         row_number() OVER (PARTITION BY c.customer_unique_id
                            ORDER BY o.order_purchase_timestamp DESC, o.order_id DESC) AS rn
  FROM shop_orders o JOIN buyer_accounts c ON o.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL
) t
WHERE rn = 1
