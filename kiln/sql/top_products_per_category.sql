-- Five best-selling products per category, ties kept.
SELECT category, product_number, total_sales, sales_rank FROM (
  SELECT category, product_number, total_sales,
         CAST(rank() OVER (PARTITION BY category ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS sales_rank
  FROM (SELECT p.category, p.product_number, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
        FROM fact_sales f JOIN dim_products p ON p.product_key = f.product_key
        GROUP BY p.category, p.product_number) t) r
WHERE sales_rank <= 5
