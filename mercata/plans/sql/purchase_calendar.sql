-- Calendar days of the whole years of order purchase dates.
WITH bounds AS (
  SELECT min(CAST(timezone('UTC', order_purchase_timestamp) AS DATE)) AS lo,
         max(CAST(timezone('UTC', order_purchase_timestamp) AS DATE)) AS hi
  FROM shop_orders
)
SELECT CAST(d AS DATE) AS calendar_date, year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter_no,
       'Qtr ' || quarter(d) AS quarter, month(d)::INTEGER AS month_no, monthname(d) AS month_name,
       day(d)::INTEGER AS day
FROM bounds, unnest(generate_series(make_date(year(lo), 1, 1)::TIMESTAMP, make_date(year(hi), 12, 31)::TIMESTAMP,
                                    INTERVAL 1 DAY)) AS t(d)
