-- Each top-up's cell on the key its radio type selects (latest file_date, then least lacci_id).
WITH r AS (SELECT file_name, line_no, trim(a_number_location) AS c, trim(indicator_4g) AS radio FROM recharges),
k AS (
  SELECT file_name, line_no,
    CASE WHEN radio IN ('129', '130') THEN 'ECI' WHEN radio IN ('128', '131') THEN 'CGI' ELSE 'LACCI' END AS kt,
    CASE WHEN radio IN ('129', '130') THEN regexp_replace(substr(c, 11, 7), '^0+', '') || '|' || substr(c, 18, 3)
         WHEN radio IN ('128', '131') THEN c
         ELSE regexp_replace(substr(c, 6, 5), '^0+', '') || '|' || substr(c, 11, 5) END AS trx_lacci
  FROM r),
idx AS (
  SELECT 'ECI' AS kt, eci AS ck, * FROM cells WHERE eci IS NOT NULL
  UNION ALL SELECT 'CGI', cgi_post, * FROM cells WHERE cgi_post IS NOT NULL
  UNION ALL SELECT 'LACCI', lacci_id, * FROM cells WHERE lacci_id IS NOT NULL),
best AS (
  SELECT kt, ck, lacci_id, area_sales, node,
    row_number() OVER (PARTITION BY kt, ck ORDER BY file_date DESC NULLS LAST, lacci_id NULLS FIRST, area_sales NULLS FIRST,
      branch NULLS FIRST, ci NULLS FIRST, cluster_sales NULLS FIRST, kabupaten NULLS FIRST, kecamatan NULLS FIRST,
      kelurahan NULLS FIRST, lac NULLS FIRST, node NULLS FIRST, provinsi NULLS FIRST, region_sales NULLS FIRST, subbranch NULLS FIRST) AS rn
  FROM idx)
SELECT k.file_name, k.line_no, k.trx_lacci, b.ck IS NOT NULL AS cell_hit, b.lacci_id AS cell_lacci_id,
  b.area_sales AS cell_area_sales, b.node AS cell_node
FROM k LEFT JOIN (SELECT * FROM best WHERE rn = 1) b ON b.kt = k.kt AND b.ck = k.trx_lacci
