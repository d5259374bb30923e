-- Fact rows numbered 1..N by order date, then order number.
SELECT CAST(row_number() OVER (ORDER BY order_date ASC NULLS FIRST, order_number ASC NULLS FIRST, product_key ASC NULLS FIRST, customer_key ASC NULLS FIRST,
         shipping_date ASC NULLS FIRST, due_date ASC NULLS FIRST, sales_amount ASC NULLS FIRST, quantity ASC NULLS FIRST, price ASC NULLS FIRST) AS BIGINT) AS line_key, *
FROM fact_sales
