-- Each distinct raw sales line once.
SELECT DISTINCT * FROM crm_sales_details
