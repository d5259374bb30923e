-- Rows per gold table.
SELECT 'dim_customers' AS table_name, count(*) AS row_count FROM dim_customers
UNION ALL
SELECT 'dim_products' AS table_name, count(*) AS row_count FROM dim_products
UNION ALL
SELECT 'fact_sales' AS table_name, count(*) AS row_count FROM fact_sales
