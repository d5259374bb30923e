-- Shipping lead times per order month.
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, count(*) AS lines, count(sls_ship_dt) AS shipped_lines,
       avg(date_diff('day', sls_order_dt, sls_ship_dt)) AS avg_ship_days,
       CAST(max(date_diff('day', sls_order_dt, sls_ship_dt)) AS INTEGER) AS max_ship_days,
       count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS late_lines
FROM silver_crm_sales_details WHERE sls_order_dt IS NOT NULL GROUP BY 1
