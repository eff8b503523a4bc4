-- Month-to-date and previous-month usual cell of each top-up's subscriber, with hit flags.
WITH s AS (
  SELECT msisdn, subs_id, row_number() OVER (PARTITION BY msisdn ORDER BY trx_date DESC NULLS LAST, subs_id NULLS FIRST,
    cust_type_desc NULLS FIRST, cust_subtype_desc NULLS FIRST) AS rn
  FROM subscribers WHERE msisdn IS NOT NULL),
r AS (
  SELECT r.file_name, r.line_no, r.msisdn, coalesce(s.subs_id, '-99') AS subs_id
  FROM recharges r LEFT JOIN (SELECT * FROM s WHERE rn = 1) s ON r.msisdn = s.msisdn),
mtd AS (
  SELECT *, row_number() OVER (PARTITION BY subs_id, msisdn ORDER BY trx_date DESC NULLS LAST, lacci_id NULLS FIRST,
    lacci_area_name NULLS FIRST, lacci_branch NULLS FIRST, lacci_ci NULLS FIRST, lacci_cluster_sales NULLS FIRST,
    lacci_kabupaten NULLS FIRST, lacci_kecamatan NULLS FIRST, lacci_kelurahan NULLS FIRST, lacci_lac NULLS FIRST,
    lacci_node NULLS FIRST, lacci_provinsi NULLS FIRST, lacci_region_sales NULLS FIRST, lacci_subbranch NULLS FIRST) AS rn
  FROM location_mtd WHERE subs_id IS NOT NULL AND msisdn IS NOT NULL),
mm AS (
  SELECT *, row_number() OVER (PARTITION BY subs_id, msisdn ORDER BY mm_date DESC NULLS LAST, lacci_id NULLS FIRST,
    lacci_area_name NULLS FIRST, lacci_branch NULLS FIRST, lacci_ci NULLS FIRST, lacci_cluster_sales NULLS FIRST,
    lacci_kabupaten NULLS FIRST, lacci_kecamatan NULLS FIRST, lacci_kelurahan NULLS FIRST, lacci_lac NULLS FIRST,
    lacci_node NULLS FIRST, lacci_provinsi NULLS FIRST, lacci_region_sales NULLS FIRST, lacci_subbranch NULLS FIRST) AS rn
  FROM location_mm WHERE subs_id IS NOT NULL AND msisdn IS NOT NULL)
SELECT r.file_name, r.line_no,
  a.subs_id IS NOT NULL AS mtd_hit, a.lacci_id AS mtd_lacci_id, coalesce(a.lacci_area_name, 'UNKNOWN') AS mtd_area, a.lacci_lac AS mtd_lac,
  b.subs_id IS NOT NULL AS mm_hit, b.lacci_id AS mm_lacci_id, coalesce(b.lacci_area_name, 'UNKNOWN') AS mm_area, b.lacci_region_sales AS mm_region_sales
FROM r
LEFT JOIN (SELECT * FROM mtd WHERE rn = 1) a ON r.subs_id <> '-99' AND a.subs_id = r.subs_id AND a.msisdn = r.msisdn
LEFT JOIN (SELECT * FROM mm WHERE rn = 1) b ON r.subs_id <> '-99' AND b.subs_id = r.subs_id AND b.msisdn = r.msisdn
