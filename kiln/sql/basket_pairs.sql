-- Product pairs bought together in at least 20 orders.
WITH items AS (
  SELECT DISTINCT sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS product FROM silver_crm_sales_details
  WHERE sls_prd_key IS NOT NULL AND sls_ord_num IS NOT NULL),
support AS (
  SELECT product, count(*) AS support FROM items GROUP BY product)
SELECT p.product_a, p.product_b, p.orders, sa.support AS support_a, sb.support AS support_b,
       CAST(p.orders AS DOUBLE) * (SELECT count(DISTINCT sls_ord_num) FROM items) / (sa.support * sb.support) AS lift
FROM (SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders
      FROM items a JOIN items b ON a.sls_ord_num = b.sls_ord_num AND a.product < b.product
      GROUP BY 1, 2 HAVING count(*) >= 20) p
JOIN support sa ON sa.product = p.product_a
JOIN support sb ON sb.product = p.product_b
