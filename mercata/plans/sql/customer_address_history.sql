WITH placed AS (
    SELECT a.customer_unique_id, o.order_purchase_timestamp AS placed_at, a.customer_zip_code_prefix,
           a.customer_city, a.customer_state,
           (a.customer_zip_code_prefix, a.customer_city, a.customer_state) AS address
    FROM shop_orders AS o JOIN buyer_accounts AS a USING (customer_id)
    WHERE a.customer_unique_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a.customer_unique_id, o.order_purchase_timestamp
                               ORDER BY o.order_id DESC) = 1
),
compared AS (
    SELECT *, lag(address) OVER (PARTITION BY customer_unique_id ORDER BY placed_at) AS before
    FROM placed
)
SELECT customer_unique_id, placed_at AS valid_from,
       lead(placed_at) OVER (PARTITION BY customer_unique_id ORDER BY placed_at) AS valid_to,
       customer_zip_code_prefix, customer_city, customer_state
FROM compared
WHERE before IS NULL OR address IS DISTINCT FROM before
