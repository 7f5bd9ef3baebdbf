-- uses: monthly_revenue_reporting
-- The KPI row of the latest reporting month: ISO month text, money and growth rounded to 2 places.
SELECT strftime(order_month, '%Y-%m-%d') AS order_month,
       order_count, delivered_order_count, unique_customers,
       round(delivered_revenue, 2) AS delivered_revenue,
       round(delivered_average_order_value, 2) AS delivered_average_order_value,
       round(previous_month_revenue, 2) AS previous_month_revenue,
       round(revenue_growth_pct, 2) AS revenue_growth_pct,
       previous_month_order_count,
       round(order_growth_pct, 2) AS order_growth_pct,
       round(delivered_merchandise_value, 2) AS delivered_merchandise_value,
       round(delivered_freight_value, 2) AS delivered_freight_value
FROM monthly_revenue_reporting
ORDER BY order_month DESC
LIMIT 1
