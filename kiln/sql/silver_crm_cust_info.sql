-- The cleansed customer table.
SELECT * FROM silver_crm_cust_info
