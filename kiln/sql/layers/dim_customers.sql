SELECT CAST(row_number() OVER (ORDER BY customer_id ASC NULLS FIRST, customer_number ASC NULLS FIRST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST, country ASC NULLS FIRST, marital_status ASC NULLS FIRST, gender ASC NULLS FIRST, birthdate ASC NULLS FIRST, create_date ASC NULLS FIRST) AS BIGINT) AS customer_key,
       customer_id, customer_number, first_name, last_name, country, marital_status, gender, birthdate, create_date
FROM dim_customer_rows
