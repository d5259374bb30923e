-- Product performance report.
SELECT f.product_key, p.product_number, p.category, p.subcategory, p.cost,
       count(DISTINCT f.order_number) AS orders, count(DISTINCT f.customer_key) AS customers,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(CAST(f.sales_amount AS BIGINT) - CAST(f.quantity AS BIGINT) * p.cost) AS BIGINT) AS margin
FROM fact_sales f JOIN dim_products p ON p.product_key = f.product_key
GROUP BY f.product_key, p.product_number, p.category, p.subcategory, p.cost
