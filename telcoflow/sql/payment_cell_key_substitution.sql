-- Payment cell key, replaced by the subscriber's MTD, else MM usual cell where the event's key is missing.
WITH s AS (
  SELECT msisdn, subs_id, row_number() OVER (PARTITION BY msisdn ORDER BY trx_date DESC NULLS LAST, subs_id NULLS FIRST,
    cust_type_desc NULLS FIRST, cust_subtype_desc NULLS FIRST) AS rn
  FROM subscribers WHERE msisdn IS NOT NULL),
p AS (
  SELECT p.file_name, p.line_no, coalesce(s.subs_id, '-99') AS subs_id,
    CASE WHEN trim(indicator_4g) IN ('129', '130') THEN regexp_replace(substr(cell_id, 10, 7), '^0', '') || '|' || regexp_replace(substr(cell_id, 17), '^0', '')
         WHEN trim(indicator_4g) IN ('128', '131') THEN cell_id
         ELSE regexp_replace(substr(cell_id, 5, 5), '^0', '') || '|' || regexp_replace(substr(cell_id, 10), '^0', '') END AS trx_lacci
  FROM payments p LEFT JOIN (SELECT * FROM s WHERE rn = 1) s ON p.msisdn_1 = s.msisdn),
mtd AS (SELECT subs_id, lacci_id, row_number() OVER (PARTITION BY subs_id ORDER BY trx_date DESC NULLS LAST, lacci_id NULLS FIRST) AS rn FROM location_mtd WHERE subs_id IS NOT NULL),
mm AS (SELECT subs_id, lacci_id, row_number() OVER (PARTITION BY subs_id ORDER BY mm_date DESC NULLS LAST, lacci_id NULLS FIRST) AS rn FROM location_mm WHERE subs_id IS NOT NULL)
SELECT p.file_name, p.line_no,
  CASE WHEN p.trx_lacci IS NOT NULL AND p.trx_lacci NOT IN ('', '|') THEN p.trx_lacci
       WHEN a.lacci_id IS NOT NULL THEN a.lacci_id WHEN b.lacci_id IS NOT NULL THEN b.lacci_id ELSE p.trx_lacci END AS cell_key,
  CASE WHEN p.trx_lacci IS NOT NULL AND p.trx_lacci NOT IN ('', '|') THEN 'EVENT'
       WHEN a.lacci_id IS NOT NULL THEN 'MTD' WHEN b.lacci_id IS NOT NULL THEN 'MM' ELSE 'NONE' END AS key_source
FROM p LEFT JOIN (SELECT * FROM mtd WHERE rn = 1) a ON a.subs_id = p.subs_id
       LEFT JOIN (SELECT * FROM mm WHERE rn = 1) b ON b.subs_id = p.subs_id
