-- Payment display cell id and lookup key, stripping at most one leading zero per part.
WITH p AS (SELECT file_name, line_no, cell_id AS c, trim(indicator_4g) AS radio FROM payments),
k AS (
  SELECT file_name, line_no, radio, c,
    CASE WHEN radio IN ('129', '130') THEN regexp_replace(substr(c, 10, 7), '^0', '') || '_' || regexp_replace(substr(c, 17), '^0', '')
         WHEN radio IN ('128', '131') THEN c
         ELSE regexp_replace(substr(c, 5, 5), '^0', '') || '_' || regexp_replace(substr(c, 10), '^0', '')
    END AS cell_id_out
  FROM p)
SELECT file_name, line_no, cell_id_out,
  CASE WHEN radio IN ('128', '131') THEN c ELSE replace(cell_id_out, '_', '|') END AS trx_lacci
FROM k
