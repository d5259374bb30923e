-- Per order month, lines that came when orders over a year newer had been seen.
WITH lines AS (
  SELECT dlv_at, CASE WHEN sls_order_dt <> 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8
                      THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS ordered
  FROM sales_deliveries),
seen AS (
  SELECT *, max(ordered) OVER (ORDER BY dlv_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS latest
  FROM lines WHERE ordered IS NOT NULL)
SELECT CAST(date_trunc('month', ordered) AS DATE) AS month, count(*) AS lines,
       count(*) FILTER (WHERE latest - ordered > 365) AS late_lines
FROM seen GROUP BY 1
