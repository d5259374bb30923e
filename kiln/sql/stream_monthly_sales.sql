-- Monthly totals once the whole sales stream has arrived.
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, count(*) AS lines,
       CAST(sum(sls_sales) AS BIGINT) AS total_sales, CAST(sum(sls_quantity) AS BIGINT) AS total_quantity
FROM silver_crm_sales_details WHERE sls_order_dt IS NOT NULL GROUP BY 1
