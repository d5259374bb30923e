-- Sales fact keyed to both dimensions.
SELECT * FROM fact_sales
