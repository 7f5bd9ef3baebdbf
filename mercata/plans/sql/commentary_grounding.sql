-- uses: monthly_revenue_reporting, commentary_numbers
-- Commentaries with numbers their month's KPI row does not support, the unsupported ones distinct and ascending.
-- Allowed: each KPI value as reported (money and growth rounded to 2 places), its magnitude, both rounded
-- to 1 and 2 places, and the year, month and day of the month.
WITH kpi AS (
  SELECT order_month, unnest([
           order_count::DOUBLE, delivered_order_count::DOUBLE, unique_customers::DOUBLE,
           round(delivered_revenue, 2), round(delivered_average_order_value, 2),
           round(previous_month_revenue, 2), round(revenue_growth_pct, 2),
           previous_month_order_count::DOUBLE, round(order_growth_pct, 2),
           round(delivered_merchandise_value, 2), round(delivered_freight_value, 2)]) AS v
  FROM monthly_revenue_reporting
),
allowed AS (
  SELECT order_month, a FROM kpi, unnest([v, round(v, 1), round(v, 2), abs(v), round(abs(v), 1), round(abs(v), 2)]) AS t(a)
  WHERE a IS NOT NULL
  UNION
  SELECT order_month, unnest([year(order_month), month(order_month), day(order_month)])::DOUBLE
  FROM monthly_revenue_reporting
),
found AS (
  SELECT DISTINCT n.commentary_id, c.order_month, unnest(n.numbers) AS number
  FROM commentary_numbers n JOIN commentaries c USING (commentary_id)
)
SELECT commentary_id, order_month, list_sort(list(number)) AS unsupported
FROM found f
WHERE NOT EXISTS (SELECT 1 FROM allowed a WHERE a.order_month = f.order_month AND a.a = f.number)
GROUP BY 1, 2
