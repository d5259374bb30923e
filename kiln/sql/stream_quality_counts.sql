-- Violation counts of the row-level sales checks.
SELECT 'check_bronze_due_date' AS check_name, (SELECT count(*) FROM crm_sales_details) AS rows_checked,
       (SELECT count(*) FROM crm_sales_details WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8
          OR sls_due_dt > 20500101 OR sls_due_dt < 19000101) AS violations
UNION ALL
SELECT 'check_sales_date_order', (SELECT count(*) FROM crm_sales_details),
       (SELECT count(*) FROM silver_crm_sales_details WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt)
UNION ALL
SELECT 'check_sales_amount_consistency', (SELECT count(*) FROM crm_sales_details),
       (SELECT count(*) FROM silver_crm_sales_details WHERE sls_sales <> sls_quantity * sls_price OR sls_sales IS NULL
          OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0)
