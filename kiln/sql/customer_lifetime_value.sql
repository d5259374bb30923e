-- Per customer: orders, lines, sales and margin at the cost of the version valid on the order date.
WITH numbered AS (
  SELECT row_number() OVER () AS line_id, * FROM silver_crm_sales_details),
matched AS (
  SELECT s.*, CAST(s.sls_sales AS BIGINT) - CAST(s.sls_quantity AS BIGINT) * v.cost AS margin,
         row_number() OVER (PARTITION BY s.line_id ORDER BY v.valid_from DESC NULLS LAST, v.product_id DESC NULLS LAST, v.cost DESC NULLS LAST) AS pick
  FROM numbered s
  LEFT JOIN version_history v ON upper(rtrim(v.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
    AND v.valid_from <= s.sls_order_dt AND (v.valid_to IS NULL OR s.sls_order_dt <= v.valid_to)),
lines AS (
  SELECT * FROM matched WHERE pick = 1)
SELECT sls_cust_id AS customer_id, count(DISTINCT sls_ord_num) AS orders, count(*) AS lines,
       CAST(sum(sls_sales) AS BIGINT) AS sales_amount, CAST(sum(margin) AS BIGINT) AS margin,
       count(*) FILTER (WHERE margin IS NULL) AS lines_without_cost,
       min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date
FROM lines
WHERE sls_cust_id IS NOT NULL
GROUP BY sls_cust_id
