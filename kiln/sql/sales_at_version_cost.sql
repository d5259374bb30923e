-- Sales lines with the cost of the version valid on the order date.
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_order_dt AS order_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, v.product_id, v.valid_from, v.cost,
       CAST(s.sls_sales AS BIGINT) - CAST(s.sls_quantity AS BIGINT) * v.cost AS margin
FROM silver_crm_sales_details s
LEFT JOIN version_history v ON upper(rtrim(v.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
  AND v.valid_from <= s.sls_order_dt AND (v.valid_to IS NULL OR s.sls_order_dt <= v.valid_to)
