-- Good and bad line counts per extract file.
WITH judged AS (
  SELECT file_name,
         CASE WHEN len(f) <> 9 THEN 'field_count'
              WHEN NOT ((f[3] = '' OR (regexp_full_match(f[3], ' *-?[0-9]+ *') AND TRY_CAST(trim(f[3], ' ') AS BIGINT) IS NOT NULL))
                    AND (f[4] = '' OR (regexp_full_match(f[4], ' *-?[0-9]+ *') AND TRY_CAST(trim(f[4], ' ') AS INTEGER) IS NOT NULL))
                    AND (f[5] = '' OR (regexp_full_match(f[5], ' *-?[0-9]+ *') AND TRY_CAST(trim(f[5], ' ') AS INTEGER) IS NOT NULL))
                    AND (f[6] = '' OR (regexp_full_match(f[6], ' *-?[0-9]+ *') AND TRY_CAST(trim(f[6], ' ') AS INTEGER) IS NOT NULL))
                    AND (f[7] = '' OR (regexp_full_match(f[7], ' *-?[0-9]+ *') AND TRY_CAST(trim(f[7], ' ') AS INTEGER) IS NOT NULL))
                    AND (f[8] = '' OR (regexp_full_match(f[8], ' *-?[0-9]+ *') AND TRY_CAST(trim(f[8], ' ') AS INTEGER) IS NOT NULL))
                    AND (f[9] = '' OR (regexp_full_match(f[9], ' *-?[0-9]+ *') AND TRY_CAST(trim(f[9], ' ') AS INTEGER) IS NOT NULL)))
              THEN 'type' END AS reason
  FROM (SELECT *, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM extract_lines
        WHERE line_no <> 1 AND regexp_replace(line, '\r$', '') <> '') l)
SELECT file_name, count(*) FILTER (WHERE reason IS NULL) AS good_lines,
       count(*) FILTER (WHERE reason IS NOT NULL) AS bad_lines
FROM judged GROUP BY file_name
