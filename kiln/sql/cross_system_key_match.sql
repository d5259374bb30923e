-- Customer-number reconciliation between CRM and ERP.
SELECT 'erp_cust_az12' AS source,
  (SELECT count(*) FROM silver_crm_cust_info) AS crm_customers,
  (SELECT count(*) FROM silver_crm_cust_info c WHERE EXISTS (SELECT 1 FROM silver_erp_cust_az12 e WHERE upper(rtrim(e.cid, ' ')) = upper(rtrim(c.cst_key, ' ')))) AS matched,
  (SELECT count(*) FROM silver_crm_cust_info c WHERE NOT EXISTS (SELECT 1 FROM silver_erp_cust_az12 e WHERE upper(rtrim(e.cid, ' ')) = upper(rtrim(c.cst_key, ' ')))) AS crm_only,
  (SELECT count(*) FROM silver_erp_cust_az12 e WHERE NOT EXISTS (SELECT 1 FROM silver_crm_cust_info c WHERE upper(rtrim(e.cid, ' ')) = upper(rtrim(c.cst_key, ' ')))) AS erp_orphans,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM silver_erp_cust_az12 WHERE cid IS NOT NULL GROUP BY upper(rtrim(cid, ' ')) HAVING count(*) > 1) r) AS erp_repeated
UNION ALL
SELECT 'erp_loc_a101' AS source,
  (SELECT count(*) FROM silver_crm_cust_info) AS crm_customers,
  (SELECT count(*) FROM silver_crm_cust_info c WHERE EXISTS (SELECT 1 FROM silver_erp_loc_a101 e WHERE upper(rtrim(e.cid, ' ')) = upper(rtrim(c.cst_key, ' ')))) AS matched,
  (SELECT count(*) FROM silver_crm_cust_info c WHERE NOT EXISTS (SELECT 1 FROM silver_erp_loc_a101 e WHERE upper(rtrim(e.cid, ' ')) = upper(rtrim(c.cst_key, ' ')))) AS crm_only,
  (SELECT count(*) FROM silver_erp_loc_a101 e WHERE NOT EXISTS (SELECT 1 FROM silver_crm_cust_info c WHERE upper(rtrim(e.cid, ' ')) = upper(rtrim(c.cst_key, ' ')))) AS erp_orphans,
  (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM silver_erp_loc_a101 WHERE cid IS NOT NULL GROUP BY upper(rtrim(cid, ' ')) HAVING count(*) > 1) r) AS erp_repeated
