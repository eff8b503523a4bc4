-- Lookup key of each top-up from its trimmed cell text; global cell ids pass through.
WITH r AS (SELECT file_name, line_no, trim(a_number_location) AS c, trim(indicator_4g) AS radio FROM recharges)
SELECT file_name, line_no,
  CASE WHEN radio IN ('129', '130') THEN regexp_replace(substr(c, 11, 7), '^0+', '') || '|' || substr(c, 18, 3)
       WHEN radio IN ('128', '131') THEN c
       ELSE regexp_replace(substr(c, 6, 5), '^0+', '') || '|' || substr(c, 11, 5)
  END AS trx_lacci
FROM r
