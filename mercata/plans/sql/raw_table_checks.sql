-- Violations per declared check of the raw marketplace tables.
WITH checks AS (
    SELECT 'not_null' AS "check", 'shop_orders' AS table_name, 'order_id' AS column_name,
           count(*) FILTER (WHERE order_id IS NULL) AS violations FROM shop_orders
    UNION ALL SELECT 'not_null', 'shop_orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM shop_orders
    UNION ALL SELECT 'not_null', 'shop_orders', 'order_status', count(*) FILTER (WHERE order_status IS NULL) FROM shop_orders
    UNION ALL SELECT 'not_null', 'shop_orders', 'order_purchase_timestamp',
                     count(*) FILTER (WHERE order_purchase_timestamp IS NULL) FROM shop_orders
    UNION ALL SELECT 'not_null', 'buyer_accounts', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM buyer_accounts
    UNION ALL SELECT 'not_null', 'buyer_accounts', 'customer_unique_id',
                     count(*) FILTER (WHERE customer_unique_id IS NULL) FROM buyer_accounts
    UNION ALL SELECT 'not_null', 'order_lines', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_lines
    UNION ALL SELECT 'not_null', 'order_lines', 'order_item_id', count(*) FILTER (WHERE order_item_id IS NULL) FROM order_lines
    UNION ALL SELECT 'not_null', 'order_lines', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM order_lines
    UNION ALL SELECT 'not_null', 'order_lines', 'seller_id', count(*) FILTER (WHERE seller_id IS NULL) FROM order_lines
    UNION ALL SELECT 'not_null', 'order_payments', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_payments
    UNION ALL SELECT 'unique', 'shop_orders', 'order_id', coalesce(sum(n) FILTER (WHERE n > 1), 0)
              FROM (SELECT count(*) AS n FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id)
    UNION ALL SELECT 'unique', 'buyer_accounts', 'customer_id', coalesce(sum(n) FILTER (WHERE n > 1), 0)
              FROM (SELECT count(*) AS n FROM buyer_accounts WHERE customer_id IS NOT NULL GROUP BY customer_id)
    UNION ALL SELECT 'unique', 'catalog_products', 'product_id', coalesce(sum(n) FILTER (WHERE n > 1), 0)
              FROM (SELECT count(*) AS n FROM catalog_products WHERE product_id IS NOT NULL GROUP BY product_id)
    UNION ALL SELECT 'unique', 'merchants', 'seller_id', coalesce(sum(n) FILTER (WHERE n > 1), 0)
              FROM (SELECT count(*) AS n FROM merchants WHERE seller_id IS NOT NULL GROUP BY seller_id)
    UNION ALL SELECT 'relationships', 'shop_orders', 'customer_id', count(*) FROM shop_orders c
              WHERE c.customer_id IS NOT NULL
                AND NOT EXISTS (SELECT 1 FROM buyer_accounts p WHERE p.customer_id = c.customer_id)
    UNION ALL SELECT 'relationships', 'order_lines', 'order_id', count(*) FROM order_lines c
              WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)
    UNION ALL SELECT 'relationships', 'order_lines', 'product_id', count(*) FROM order_lines c
              WHERE c.product_id IS NOT NULL
                AND NOT EXISTS (SELECT 1 FROM catalog_products p WHERE p.product_id = c.product_id)
    UNION ALL SELECT 'relationships', 'order_lines', 'seller_id', count(*) FROM order_lines c
              WHERE c.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM merchants p WHERE p.seller_id = c.seller_id)
    UNION ALL SELECT 'relationships', 'order_payments', 'order_id', count(*) FROM order_payments c
              WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.order_id = c.order_id)
    UNION ALL SELECT 'accepted_values', 'shop_orders', 'order_status', count(*) FROM shop_orders
              WHERE order_status IS NOT NULL
                AND order_status NOT IN ('approved', 'canceled', 'created', 'delivered', 'invoiced',
                                         'processing', 'shipped', 'unavailable')
)
SELECT "check", table_name, column_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed
FROM checks
