-- The cleansed ERP locations.
SELECT * FROM silver_erp_loc_a101
