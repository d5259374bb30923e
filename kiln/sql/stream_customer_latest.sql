-- Current customer table after all records arrived.
SELECT * FROM silver_crm_cust_info
