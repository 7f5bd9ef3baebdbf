-- uses: order_facts
SELECT
    CAST(date_trunc('month', order_purchase_date) AS DATE) AS order_month,
    CASE
        WHEN total_payment_value IS NULL THEN 'no payment'
        WHEN total_item_value IS NULL THEN 'no item total'
        WHEN round(payment_item_difference, 2) = 0 THEN 'matched'
        WHEN payment_item_difference > 0 THEN 'overpaid'
        ELSE 'underpaid'
    END AS outcome,
    count(*) AS orders,
    sum(total_payment_value) AS payment_value,
    sum(total_item_value) AS item_value,
    round(sum(payment_item_difference), 2) AS difference
FROM order_facts
GROUP BY ALL
