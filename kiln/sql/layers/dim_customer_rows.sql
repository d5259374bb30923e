SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
       c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
       CASE WHEN c.cst_gndr IS NOT NULL AND upper(rtrim(c.cst_gndr, ' ')) <> 'N/A' THEN c.cst_gndr
            ELSE coalesce(a.gen, 'n/a') END AS gender,
       a.bdate AS birthdate, c.cst_create_date AS create_date
FROM silver_crm_cust_info c
LEFT JOIN silver_erp_cust_az12 a ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(a.cid, ' '))
LEFT JOIN silver_erp_loc_a101 l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
