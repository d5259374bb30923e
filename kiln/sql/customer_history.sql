-- All versions of each customer's name, marital status and gender.
WITH records AS (
  SELECT cst_id AS customer_id, cst_create_date AS valid_from, trim(cst_firstname, ' ') AS first_name, trim(cst_lastname, ' ') AS last_name,
         CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS marital_status,
         CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS gender
  FROM crm_cust_info WHERE cst_id IS NOT NULL),
days AS (
  SELECT * FROM records
  QUALIFY row_number() OVER (
    PARTITION BY customer_id, valid_from
    ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST, marital_status DESC NULLS LAST, gender DESC NULLS LAST) = 1),
starts AS (
  SELECT * FROM days
  WINDOW turn AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
  QUALIFY row_number() OVER turn = 1
       OR lag(ROW(first_name, last_name, marital_status, gender)) OVER turn IS DISTINCT FROM ROW(first_name, last_name, marital_status, gender))
SELECT customer_id, CAST(row_number() OVER turn AS INTEGER) AS version, first_name, last_name, marital_status, gender, valid_from,
       CAST(lead(valid_from) OVER turn - 1 AS DATE) AS valid_to, lead(1) OVER turn IS NULL AS is_current
FROM starts WINDOW turn AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
