-- uses: order_facts, fx_rates_append
WITH rates AS (
    SELECT rate_date, rate FROM fx_rates_append
    WHERE base_currency = 'EUR' AND target_currency = 'BRL' AND rate_date IS NOT NULL
      AND rate > 0 AND isfinite(rate)
),
converted AS (
    SELECT f.order_purchase_date, f.total_payment_value, r.rate
    FROM order_facts AS f
    ASOF LEFT JOIN rates AS r ON f.order_purchase_date >= r.rate_date
    WHERE f.order_status = 'delivered'
)
SELECT
    CAST(date_trunc('month', order_purchase_date) AS DATE) AS order_month,
    count(*) AS delivered_orders,
    sum(total_payment_value) AS delivered_revenue,
    sum(total_payment_value / rate) AS delivered_revenue_eur,
    count(*) FILTER (total_payment_value IS NOT NULL AND rate IS NULL) AS unconverted_orders
FROM converted
GROUP BY ALL
