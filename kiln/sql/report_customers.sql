-- Customer behaviour report.
SELECT f.customer_key, c.customer_id, c.customer_number, c.country,
       count(DISTINCT f.order_number) AS orders, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity, min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date
FROM fact_sales f JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY f.customer_key, c.customer_id, c.customer_number, c.country
