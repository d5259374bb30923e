-- Share of fact rows reaching both dimensions per month.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
       count(*) FILTER (WHERE customer_key IS NULL) AS missing_customer,
       count(*) FILTER (WHERE product_key IS NULL) AS missing_product,
       CAST(coalesce(sum(sales_amount) FILTER (WHERE customer_key IS NULL OR product_key IS NULL), 0) AS BIGINT) AS unmatched_sales,
       CAST(count(*) - count(*) FILTER (WHERE customer_key IS NULL OR product_key IS NULL) AS DOUBLE) / count(*) AS coverage
FROM fact_sales GROUP BY 1
