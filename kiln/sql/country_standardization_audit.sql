-- How raw country values map to standard ones.
SELECT cntry AS raw_value,
       CASE WHEN trim(cntry, ' ') IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            ELSE trim(cntry, ' ') END AS standard_value,
       count(*) AS rows
FROM erp_loc_a101
GROUP BY cntry
