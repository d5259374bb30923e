SELECT CAST(row_number() OVER (ORDER BY start_date ASC NULLS FIRST, product_number ASC NULLS FIRST, product_id ASC NULLS FIRST, product_name ASC NULLS FIRST, category_id ASC NULLS FIRST, category ASC NULLS FIRST, subcategory ASC NULLS FIRST, maintenance ASC NULLS FIRST, cost ASC NULLS FIRST, product_line ASC NULLS FIRST) AS BIGINT) AS product_key,
       product_id, product_number, product_name, category_id, category, subcategory, maintenance, cost, product_line, start_date
FROM dim_product_rows
