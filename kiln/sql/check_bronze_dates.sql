-- Unusable raw sales dates per column and reason.
SELECT column_name, reason, count(*) AS rows FROM (
SELECT 'sls_order_dt' AS column_name,
       CASE WHEN sls_order_dt <= 0 THEN 'not_positive'
            WHEN length(CAST(sls_order_dt AS VARCHAR)) <> 8 THEN 'length'
            WHEN sls_order_dt < 19000101 OR sls_order_dt > 20500101 THEN 'out_of_range'
            WHEN try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') IS NULL THEN 'not_a_date' END AS reason
FROM crm_sales_details WHERE sls_order_dt IS NOT NULL
UNION ALL
SELECT 'sls_ship_dt' AS column_name,
       CASE WHEN sls_ship_dt <= 0 THEN 'not_positive'
            WHEN length(CAST(sls_ship_dt AS VARCHAR)) <> 8 THEN 'length'
            WHEN sls_ship_dt < 19000101 OR sls_ship_dt > 20500101 THEN 'out_of_range'
            WHEN try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') IS NULL THEN 'not_a_date' END AS reason
FROM crm_sales_details WHERE sls_ship_dt IS NOT NULL
UNION ALL
SELECT 'sls_due_dt' AS column_name,
       CASE WHEN sls_due_dt <= 0 THEN 'not_positive'
            WHEN length(CAST(sls_due_dt AS VARCHAR)) <> 8 THEN 'length'
            WHEN sls_due_dt < 19000101 OR sls_due_dt > 20500101 THEN 'out_of_range'
            WHEN try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') IS NULL THEN 'not_a_date' END AS reason
FROM crm_sales_details WHERE sls_due_dt IS NOT NULL
) d WHERE reason IS NOT NULL GROUP BY column_name, reason
