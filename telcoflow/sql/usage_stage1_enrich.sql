-- Usage stage 1: valid rows numbered per file, subscriber, resolved location and signed revenue.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no)::BIGINT AS rec_id
  FROM usage_records WHERE "timestamp" IS NOT NULL AND a_party IS NOT NULL AND account_delta IS NOT NULL),
u AS (
  SELECT file_name, line_no, rec_id, a_party AS msisdn,
    (CASE WHEN regexp_full_match("timestamp", '[0-9]{14}') THEN try_strptime("timestamp", '%Y%m%d%H%M%S') END)::DATE AS trx_date,
    CASE WHEN trim(future_string3) IN ('129', '130') THEN 'ECI' ELSE 'LACCI' END AS kt,
    CASE WHEN trim(future_string3) IN ('129', '130') THEN regexp_replace(substr(cell_id, 11, 7), '^0+', '') || '|' || substr(cell_id, 18, 3)
         ELSE regexp_replace(substr(cell_id, 6, 5), '^0+', '') || '|' || substr(cell_id, 11, 5) END AS trx_lacci,
    CASE WHEN account_delta = '' THEN 0::DECIMAL(20, 4)
         WHEN upper(credit_indicator) = 'C' THEN -TRY_CAST(trim(account_delta) AS DECIMAL(20, 4))
         ELSE TRY_CAST(trim(account_delta) AS DECIMAL(20, 4)) END AS rev
  FROM v),
s AS (
  SELECT msisdn, subs_id, row_number() OVER (PARTITION BY msisdn ORDER BY trx_date DESC NULLS LAST, subs_id NULLS FIRST,
    cust_type_desc NULLS FIRST, cust_subtype_desc NULLS FIRST) AS rn
  FROM subscribers WHERE msisdn IS NOT NULL),
us AS (SELECT u.*, coalesce(s.subs_id, '-99') AS subs_id FROM u LEFT JOIN (SELECT * FROM s WHERE rn = 1) s ON s.msisdn = u.msisdn),
mtd AS (
  SELECT subs_id, msisdn, lacci_id, lacci_area_name, row_number() OVER (PARTITION BY subs_id, msisdn ORDER BY trx_date DESC NULLS LAST,
    lacci_id NULLS FIRST, lacci_area_name NULLS FIRST, lacci_branch NULLS FIRST, lacci_ci NULLS FIRST, lacci_cluster_sales NULLS FIRST,
    lacci_kabupaten NULLS FIRST, lacci_kecamatan NULLS FIRST, lacci_kelurahan NULLS FIRST, lacci_lac NULLS FIRST,
    lacci_node NULLS FIRST, lacci_provinsi NULLS FIRST, lacci_region_sales NULLS FIRST, lacci_subbranch NULLS FIRST) AS rn
  FROM location_mtd WHERE subs_id IS NOT NULL AND msisdn IS NOT NULL),
mm AS (
  SELECT subs_id, msisdn, lacci_id, lacci_area_name, row_number() OVER (PARTITION BY subs_id, msisdn ORDER BY mm_date DESC NULLS LAST,
    lacci_id NULLS FIRST, lacci_area_name NULLS FIRST, lacci_branch NULLS FIRST, lacci_ci NULLS FIRST, lacci_cluster_sales NULLS FIRST,
    lacci_kabupaten NULLS FIRST, lacci_kecamatan NULLS FIRST, lacci_kelurahan NULLS FIRST, lacci_lac NULLS FIRST,
    lacci_node NULLS FIRST, lacci_provinsi NULLS FIRST, lacci_region_sales NULLS FIRST, lacci_subbranch NULLS FIRST) AS rn
  FROM location_mm WHERE subs_id IS NOT NULL AND msisdn IS NOT NULL),
idx AS (
  SELECT 'ECI' AS kt, eci AS ck, * FROM cells WHERE eci IS NOT NULL
  UNION ALL SELECT 'LACCI', lacci_id, * FROM cells WHERE lacci_id IS NOT NULL),
cb AS (
  SELECT kt, ck, lacci_id, area_sales,
    row_number() OVER (PARTITION BY kt, ck ORDER BY file_date DESC NULLS LAST, lacci_id NULLS FIRST, area_sales NULLS FIRST,
      branch NULLS FIRST, ci NULLS FIRST, cluster_sales NULLS FIRST, kabupaten NULLS FIRST, kecamatan NULLS FIRST,
      kelurahan NULLS FIRST, lac NULLS FIRST, node NULLS FIRST, provinsi NULLS FIRST, region_sales NULLS FIRST, subbranch NULLS FIRST) AS rn
  FROM idx),
j AS (
  SELECT us.*, c.ck IS NOT NULL AS c_hit, c.lacci_id AS c_id, c.area_sales AS c_area,
    a.subs_id IS NOT NULL AS a_hit, a.lacci_id AS a_id, coalesce(a.lacci_area_name, 'UNKNOWN') AS a_area,
    b.subs_id IS NOT NULL AS b_hit, b.lacci_id AS b_id, coalesce(b.lacci_area_name, 'UNKNOWN') AS b_area
  FROM us
  LEFT JOIN (SELECT * FROM cb WHERE rn = 1) c ON c.kt = us.kt AND c.ck = us.trx_lacci AND us.trx_lacci NOT IN ('', '|')
  LEFT JOIN (SELECT * FROM mtd WHERE rn = 1) a ON us.subs_id <> '-99' AND a.subs_id = us.subs_id AND a.msisdn = us.msisdn
  LEFT JOIN (SELECT * FROM mm WHERE rn = 1) b ON us.subs_id <> '-99' AND b.subs_id = us.subs_id AND b.msisdn = us.msisdn)
SELECT file_name, line_no, rec_id, msisdn, trx_date, subs_id, trx_lacci,
  CASE WHEN c_hit AND c_area IS NOT NULL AND c_area <> 'UNKNOWN' THEN c_id
       WHEN a_hit AND a_area <> 'UNKNOWN' THEN a_id
       WHEN b_hit AND b_area <> 'UNKNOWN' THEN b_id ELSE '-99' END AS lacci_id,
  CASE WHEN c_hit AND c_area IS NOT NULL AND c_area <> 'UNKNOWN' THEN '0'
       WHEN a_hit AND a_area <> 'UNKNOWN' THEN '1'
       WHEN b_hit AND b_area <> 'UNKNOWN' THEN '2' ELSE '-1' END AS lacci_closing_flag,
  rev
FROM j
