-- Payment location packed as flag#id and unpacked again, after key substitution and the cell cascade.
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
mm AS (SELECT subs_id, lacci_id, row_number() OVER (PARTITION BY subs_id ORDER BY mm_date DESC NULLS LAST, lacci_id NULLS FIRST) AS rn FROM location_mm WHERE subs_id IS NOT NULL),
k AS (
  SELECT p.file_name, p.line_no, a.lacci_id AS mtd_key, b.lacci_id AS mm_key,
    CASE WHEN p.trx_lacci IS NOT NULL AND p.trx_lacci NOT IN ('', '|') THEN p.trx_lacci
         WHEN a.lacci_id IS NOT NULL THEN a.lacci_id WHEN b.lacci_id IS NOT NULL THEN b.lacci_id ELSE p.trx_lacci END AS cell_key
  FROM p LEFT JOIN (SELECT * FROM mtd WHERE rn = 1) a ON a.subs_id = p.subs_id
         LEFT JOIN (SELECT * FROM mm WHERE rn = 1) b ON b.subs_id = p.subs_id),
idx AS (
  SELECT 1 AS pr, lacci_id AS ck, * FROM cells WHERE lacci_id IS NOT NULL
  UNION ALL SELECT 2, eci, * FROM cells WHERE eci IS NOT NULL
  UNION ALL SELECT 3, cgi_post, * FROM cells WHERE cgi_post IS NOT NULL),
best AS (
  SELECT pr, ck, lacci_id, area_sales,
    row_number() OVER (PARTITION BY pr, ck ORDER BY file_date DESC NULLS LAST, lacci_id NULLS FIRST, area_sales NULLS FIRST,
      branch NULLS FIRST, ci NULLS FIRST, cluster_sales NULLS FIRST, kabupaten NULLS FIRST, kecamatan NULLS FIRST,
      kelurahan NULLS FIRST, lac NULLS FIRST, node NULLS FIRST, provinsi NULLS FIRST, region_sales NULLS FIRST, subbranch NULLS FIRST) AS rn
  FROM idx),
hit AS (
  SELECT k.file_name, k.line_no, k.cell_key, k.mtd_key, k.mm_key,
    arg_min(b.lacci_id, b.pr) AS lacci_id, arg_min(b.area_sales, b.pr) AS area, count(b.pr) AS hits
  FROM k LEFT JOIN (SELECT * FROM best WHERE rn = 1) b ON b.ck = k.cell_key
  GROUP BY ALL),
loc AS (
  SELECT file_name, line_no,
    CASE WHEN hits > 0 AND cell_key <> '-99' AND area IS NOT NULL AND area <> 'UNKNOWN' THEN lacci_id ELSE '-99' END AS lacci_id,
    CASE WHEN hits > 0 AND cell_key <> '-99' AND area IS NOT NULL AND area <> 'UNKNOWN'
         THEN CASE WHEN cell_key = mtd_key THEN '1' WHEN cell_key = mm_key THEN '2' ELSE '0' END ELSE '-1' END AS flag
  FROM hit)
SELECT file_name, line_no, flag || '#' || lacci_id AS lacci_id_flag, flag AS lacci_closing_flag_out, lacci_id AS lacci_id_out FROM loc
