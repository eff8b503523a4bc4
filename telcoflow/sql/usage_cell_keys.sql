-- Display cell id and lookup key of each usage row from its fixed-width cell text.
WITH u AS (SELECT file_name, line_no, cell_id AS c, trim(future_string3) AS r FROM usage_records)
SELECT file_name, line_no,
  CASE WHEN r IN ('129', '130')
       THEN regexp_replace(substr(c, 11, 7), '^0+', '') || '_' || (CASE WHEN length(c) - 19 > 0 THEN substr(c, 18, length(c) - 19) ELSE '' END)
       ELSE regexp_replace(substr(c, 6, 5), '^0+', '') || '_' || (CASE WHEN length(c) - 12 > 0 THEN substr(c, 11, length(c) - 12) ELSE '' END)
  END AS cell_id_out,
  CASE WHEN r IN ('129', '130')
       THEN regexp_replace(substr(c, 11, 7), '^0+', '') || '|' || substr(c, 18, 3)
       ELSE regexp_replace(substr(c, 6, 5), '^0+', '') || '|' || substr(c, 11, 5)
  END AS trx_lacci
FROM u
