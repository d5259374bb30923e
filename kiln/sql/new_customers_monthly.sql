-- First-time and returning customers per month.
WITH customer_months AS (
  SELECT DISTINCT c.customer_id, CAST(date_trunc('month', f.order_date) AS DATE) AS month
  FROM fact_sales f JOIN dim_customers c ON c.customer_key = f.customer_key
  WHERE f.order_date IS NOT NULL),
firsts AS (
  SELECT customer_id, min(month) AS first_month FROM customer_months GROUP BY customer_id)
SELECT m.month, count(*) AS active_customers, count(*) FILTER (WHERE m.month = f.first_month) AS new_customers,
       count(*) - count(*) FILTER (WHERE m.month = f.first_month) AS returning_customers
FROM customer_months m JOIN firsts f USING (customer_id) GROUP BY m.month
