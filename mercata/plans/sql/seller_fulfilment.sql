-- uses: order_facts
WITH seller_orders AS (
    SELECT DISTINCT
        l.seller_id,
        f.order_id,
        f.order_delivered_carrier_date AS handed_over,
        coalesce(f.delivery_delay_days > 0, false) AS late_delivery,
        EXISTS (
            SELECT 1 FROM order_lines AS x
            WHERE x.order_id = l.order_id AND x.seller_id = l.seller_id
              AND x.shipping_limit_date < f.order_delivered_carrier_date
        ) AS late_handover
    FROM order_lines AS l
    JOIN order_facts AS f ON f.order_id = l.order_id AND f.order_status = 'delivered'
)
SELECT
    seller_id,
    count(*) AS delivered_orders,
    count(*) FILTER (late_handover) AS late_handover_orders,
    count(*) FILTER (late_handover) / nullif(count(handed_over), 0) AS late_handover_rate,
    count(*) FILTER (late_delivery) AS late_delivery_orders,
    count(*) FILTER (late_handover AND late_delivery) AS late_both_orders
FROM seller_orders
GROUP BY seller_id
