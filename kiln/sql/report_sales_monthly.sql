-- Monthly sales trend.
SELECT month, total_sales, total_quantity, orders, customers,
       total_sales - lag(total_sales) OVER (ORDER BY month) AS sales_change
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
             CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT order_number) AS orders,
             count(DISTINCT customer_key) AS customers
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1) m
ORDER BY month
