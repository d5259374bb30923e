-- Customers, orders and sales by age band at 2026-01-01.
SELECT age_band, count(DISTINCT customer_id) AS customers, count(DISTINCT order_number) AS orders,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM (SELECT f.order_number, f.sales_amount, c.customer_id,
             CASE WHEN c.birthdate IS NULL THEN 'unknown'
                  WHEN (year(DATE '2026-01-01') - year(c.birthdate) - CASE WHEN month(c.birthdate) > 1 OR (month(c.birthdate) = 1 AND day(c.birthdate) > 1) THEN 1 ELSE 0 END) <= 24 THEN 'under 25'
                  WHEN (year(DATE '2026-01-01') - year(c.birthdate) - CASE WHEN month(c.birthdate) > 1 OR (month(c.birthdate) = 1 AND day(c.birthdate) > 1) THEN 1 ELSE 0 END) <= 34 THEN '25-34'
                  WHEN (year(DATE '2026-01-01') - year(c.birthdate) - CASE WHEN month(c.birthdate) > 1 OR (month(c.birthdate) = 1 AND day(c.birthdate) > 1) THEN 1 ELSE 0 END) <= 44 THEN '35-44'
                  WHEN (year(DATE '2026-01-01') - year(c.birthdate) - CASE WHEN month(c.birthdate) > 1 OR (month(c.birthdate) = 1 AND day(c.birthdate) > 1) THEN 1 ELSE 0 END) <= 54 THEN '45-54'
                  WHEN (year(DATE '2026-01-01') - year(c.birthdate) - CASE WHEN month(c.birthdate) > 1 OR (month(c.birthdate) = 1 AND day(c.birthdate) > 1) THEN 1 ELSE 0 END) <= 64 THEN '55-64'
                  ELSE '65 and over' END AS age_band
      FROM fact_sales f JOIN dim_customers c ON c.customer_key = f.customer_key) a
GROUP BY age_band
