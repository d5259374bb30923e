-- Final silver rows of the sales stream.
SELECT * FROM silver_crm_sales_details
