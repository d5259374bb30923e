-- Sales per product line and order year.
SELECT product_line, order_year, total_sales, total_quantity, orders,
       CASE WHEN sum(total_sales) OVER (PARTITION BY order_year) <> 0
            THEN CAST(total_sales AS DOUBLE) / sum(total_sales) OVER (PARTITION BY order_year) END AS share_of_year
FROM (SELECT p.product_line, CAST(year(f.order_date) AS INTEGER) AS order_year, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
             CAST(sum(f.quantity) AS BIGINT) AS total_quantity, count(DISTINCT f.order_number) AS orders
      FROM fact_sales f JOIN dim_products p ON p.product_key = f.product_key
      WHERE f.order_date IS NOT NULL GROUP BY 1, 2) g
