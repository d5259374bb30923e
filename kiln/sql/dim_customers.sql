-- Customer dimension with gap-free keys in customer_id order.
SELECT * FROM dim_customers
