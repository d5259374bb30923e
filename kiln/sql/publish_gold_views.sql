-- Rows a read of each gold view returns.
SELECT 'dim_customers' AS view_name, count(*) AS row_count FROM dim_customers
UNION ALL
SELECT 'dim_products' AS view_name, count(*) AS row_count FROM dim_products
UNION ALL
SELECT 'fact_sales' AS view_name, count(*) AS row_count FROM fact_sales
