-- Payments whose lookup key matches a cell's lac-ci id, with that cell's lac and area.
WITH p AS (
  SELECT file_name, line_no, cell_id AS c, trim(indicator_4g) AS radio FROM payments),
k AS (
  SELECT file_name, line_no,
    CASE WHEN radio IN ('129', '130') THEN regexp_replace(substr(c, 10, 7), '^0', '') || '|' || regexp_replace(substr(c, 17), '^0', '')
         WHEN radio IN ('128', '131') THEN c
         ELSE regexp_replace(substr(c, 5, 5), '^0', '') || '|' || regexp_replace(substr(c, 10), '^0', '') END AS trx_lacci
  FROM p),
c AS (
  SELECT lacci_id, lac, area_sales, row_number() OVER (PARTITION BY lacci_id ORDER BY file_date DESC NULLS LAST, area_sales NULLS FIRST, lac NULLS FIRST) AS rn
  FROM cells WHERE lacci_id IS NOT NULL)
SELECT k.file_name, k.line_no, c.lacci_id IS NOT NULL AS matched, c.lac, c.area_sales
FROM k LEFT JOIN (SELECT * FROM c WHERE rn = 1) c ON k.trx_lacci = c.lacci_id
