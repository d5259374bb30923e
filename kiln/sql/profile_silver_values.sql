-- Distinct values of the code columns.
SELECT * FROM (
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, upper(rtrim(cst_marital_status, ' ')) AS value_key, min(cst_marital_status) AS value, count(*) AS rows FROM silver_crm_cust_info GROUP BY upper(rtrim(cst_marital_status, ' '))
UNION ALL
SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, upper(rtrim(prd_line, ' ')) AS value_key, min(prd_line) AS value, count(*) AS rows FROM silver_crm_prd_info GROUP BY upper(rtrim(prd_line, ' '))
UNION ALL
SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, upper(rtrim(gen, ' ')) AS value_key, min(gen) AS value, count(*) AS rows FROM silver_erp_cust_az12 GROUP BY upper(rtrim(gen, ' '))
UNION ALL
SELECT 'erp_loc_a101' AS table_name, 'cntry' AS column_name, upper(rtrim(cntry, ' ')) AS value_key, min(cntry) AS value, count(*) AS rows FROM silver_erp_loc_a101 GROUP BY upper(rtrim(cntry, ' '))
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, upper(rtrim(maintenance, ' ')) AS value_key, min(maintenance) AS value, count(*) AS rows FROM silver_erp_px_cat_g1v2 GROUP BY upper(rtrim(maintenance, ' '))
) p ORDER BY table_name, column_name, value_key NULLS FIRST
