-- Sales by customer country and product category.
SELECT c.country, p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity, count(*) AS lines
FROM fact_sales f JOIN dim_customers c ON c.customer_key = f.customer_key
JOIN dim_products p ON p.product_key = f.product_key
GROUP BY c.country, p.category
