-- Monthly cohort retention.
WITH customer_months AS (
  SELECT DISTINCT c.customer_id, CAST(date_trunc('month', f.order_date) AS DATE) AS month
  FROM fact_sales f JOIN dim_customers c ON c.customer_key = f.customer_key
  WHERE f.order_date IS NOT NULL),
firsts AS (
  SELECT customer_id, min(month) AS first_month FROM customer_months GROUP BY customer_id)
SELECT cohort_month, month_offset, cohort_size, active_customers,
       CAST(active_customers AS DOUBLE) / cohort_size AS retention
FROM (SELECT f.first_month AS cohort_month,
             CAST((year(m.month) - year(f.first_month)) * 12 + month(m.month) - month(f.first_month) AS INTEGER) AS month_offset,
             count(*) AS active_customers
      FROM customer_months m JOIN firsts f USING (customer_id) GROUP BY 1, 2) g
JOIN (SELECT first_month, count(*) AS cohort_size FROM firsts GROUP BY first_month) s ON s.first_month = g.cohort_month
