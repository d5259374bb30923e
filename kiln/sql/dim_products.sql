-- Current-product dimension with gap-free keys.
SELECT * FROM dim_products
