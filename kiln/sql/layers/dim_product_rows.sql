SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
       p.cat_id AS category_id, g.cat AS category, g.subcat AS subcategory, g.maintenance AS maintenance,
       p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
FROM silver_crm_prd_info p
LEFT JOIN silver_erp_px_cat_g1v2 g ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(g.id, ' '))
WHERE p.prd_end_dt IS NULL
