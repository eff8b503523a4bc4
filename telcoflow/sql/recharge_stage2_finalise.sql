-- Recharge stage 2: outcome of every stage-1 row (DUP1, DUP3, DUP2, then GOOD or REJECT).
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no)::BIGINT AS rec_id
  FROM recharges WHERE "timestamp" IS NOT NULL AND msisdn IS NOT NULL AND deltabalance IS NOT NULL),
r AS (
  SELECT file_name, line_no, rec_id, msisdn, account, deltabalance,
    CASE WHEN regexp_full_match("timestamp", '[0-9]{14}') THEN try_strptime("timestamp", '%Y%m%d%H%M%S') END AS timestamp_r,
    CASE WHEN trim(indicator_4g) IN ('129', '130') THEN 'ECI' WHEN trim(indicator_4g) IN ('128', '131') THEN 'CGI' ELSE 'LACCI' END AS kt,
    CASE WHEN trim(indicator_4g) IN ('129', '130') THEN regexp_replace(substr(trim(a_number_location), 11, 7), '^0+', '') || '|' || substr(trim(a_number_location), 18, 3)
         WHEN trim(indicator_4g) IN ('128', '131') THEN trim(a_number_location)
         ELSE regexp_replace(substr(trim(a_number_location), 6, 5), '^0+', '') || '|' || substr(trim(a_number_location), 11, 5) END AS trx_lacci
  FROM v),
idx AS (
  SELECT 'ECI' AS kt, eci AS ck, * FROM cells WHERE eci IS NOT NULL
  UNION ALL SELECT 'CGI', cgi_post, * FROM cells WHERE cgi_post IS NOT NULL
  UNION ALL SELECT 'LACCI', lacci_id, * FROM cells WHERE lacci_id IS NOT NULL),
j AS (
  SELECT r.*,
    CASE WHEN s.msisdn IS NULL THEN '-99' ELSE s.subs_id END AS subs_id,
    CASE WHEN s.msisdn IS NULL THEN 'NQ' ELSE s.cust_type_desc END AS cust_type_desc,
    CASE WHEN s.msisdn IS NULL THEN 'NQ' ELSE s.cust_subtype_desc END AS cust_subtype_desc,
    c.ck IS NOT NULL AS c_hit, c.lacci_id AS c_id, c.area_sales AS c_area, c.lac AS c_lac, c.ci AS c_ci, c.node AS c_node_type, c.area_sales AS c_area_sales, c.region_sales AS c_region_sales, c.branch AS c_branch, c.subbranch AS c_subbranch, c.cluster_sales AS c_cluster_sales, c.provinsi AS c_provinsi, c.kabupaten AS c_kabupaten, c.kecamatan AS c_kecamatan, c.kelurahan AS c_kelurahan
  FROM r
  LEFT JOIN subscribers s ON s.msisdn = r.msisdn
  LEFT JOIN idx c ON c.kt = r.kt AND c.ck = r.trx_lacci),
h AS (
  SELECT j.*, a.subs_id IS NOT NULL AS a_hit, a.lacci_id AS a_id, coalesce(a.lacci_area_name, 'UNKNOWN') AS a_area, a.lacci_lac AS a_lac, a.lacci_ci AS a_ci, a.lacci_node AS a_node_type, a.lacci_area_name AS a_area_sales, a.lacci_region_sales AS a_region_sales, a.lacci_branch AS a_branch, a.lacci_subbranch AS a_subbranch, a.lacci_cluster_sales AS a_cluster_sales, a.lacci_provinsi AS a_provinsi, a.lacci_kabupaten AS a_kabupaten, a.lacci_kecamatan AS a_kecamatan, a.lacci_kelurahan AS a_kelurahan,
    b.subs_id IS NOT NULL AS b_hit, b.lacci_id AS b_id, coalesce(b.lacci_area_name, 'UNKNOWN') AS b_area, b.lacci_lac AS b_lac, b.lacci_ci AS b_ci, b.lacci_node AS b_node_type, b.lacci_area_name AS b_area_sales, b.lacci_region_sales AS b_region_sales, b.lacci_branch AS b_branch, b.lacci_subbranch AS b_subbranch, b.lacci_cluster_sales AS b_cluster_sales, b.lacci_provinsi AS b_provinsi, b.lacci_kabupaten AS b_kabupaten, b.lacci_kecamatan AS b_kecamatan, b.lacci_kelurahan AS b_kelurahan
  FROM j
  LEFT JOIN location_mtd a ON j.subs_id <> '-99' AND a.subs_id = j.subs_id AND a.msisdn = j.msisdn
  LEFT JOIN location_mm b ON j.subs_id <> '-99' AND b.subs_id = j.subs_id AND b.msisdn = j.msisdn),
e AS (
  SELECT file_name, line_no, rec_id, msisdn, account, deltabalance, timestamp_r, timestamp_r::DATE AS event_date,
  subs_id, cust_type_desc, cust_subtype_desc,
  CASE WHEN c_hit AND c_area IS NOT NULL AND c_area <> 'UNKNOWN' THEN c_id
       WHEN a_hit AND a_area <> 'UNKNOWN' THEN a_id
       WHEN b_hit AND b_area <> 'UNKNOWN' THEN b_id ELSE '-99' END AS lacci_id,
  CASE WHEN c_hit AND c_area IS NOT NULL AND c_area <> 'UNKNOWN' THEN '0'
       WHEN a_hit AND a_area <> 'UNKNOWN' THEN '1'
       WHEN b_hit AND b_area <> 'UNKNOWN' THEN '2' ELSE '-1' END AS lacci_closing_flag,
  CASE WHEN c_hit THEN c_lac WHEN a_hit THEN a_lac WHEN b_hit THEN b_lac ELSE 'NQ' END AS lac,
  CASE WHEN c_hit THEN c_ci WHEN a_hit THEN a_ci WHEN b_hit THEN b_ci ELSE 'NQ' END AS ci,
  CASE WHEN c_hit THEN c_node_type WHEN a_hit THEN a_node_type WHEN b_hit THEN b_node_type ELSE 'NQ' END AS node_type,
  CASE WHEN c_hit THEN c_area_sales WHEN a_hit THEN a_area_sales WHEN b_hit THEN b_area_sales ELSE 'NQ' END AS area_sales,
  CASE WHEN c_hit THEN c_region_sales WHEN a_hit THEN a_region_sales WHEN b_hit THEN b_region_sales ELSE 'NQ' END AS region_sales,
  CASE WHEN c_hit THEN c_branch WHEN a_hit THEN a_branch WHEN b_hit THEN b_branch ELSE 'NQ' END AS branch,
  CASE WHEN c_hit THEN c_subbranch WHEN a_hit THEN a_subbranch WHEN b_hit THEN b_subbranch ELSE 'NQ' END AS subbranch,
  CASE WHEN c_hit THEN c_cluster_sales WHEN a_hit THEN a_cluster_sales WHEN b_hit THEN b_cluster_sales ELSE 'NQ' END AS cluster_sales,
  CASE WHEN c_hit THEN c_provinsi WHEN a_hit THEN a_provinsi WHEN b_hit THEN b_provinsi ELSE 'NQ' END AS provinsi,
  CASE WHEN c_hit THEN c_kabupaten WHEN a_hit THEN a_kabupaten WHEN b_hit THEN b_kabupaten ELSE 'NQ' END AS kabupaten,
  CASE WHEN c_hit THEN c_kecamatan WHEN a_hit THEN a_kecamatan WHEN b_hit THEN b_kecamatan ELSE 'NQ' END AS kecamatan,
  CASE WHEN c_hit THEN c_kelurahan WHEN a_hit THEN a_kelurahan WHEN b_hit THEN b_kelurahan ELSE 'NQ' END AS kelurahan
  FROM h),
d3 AS (SELECT *, rank() OVER (PARTITION BY file_name, rec_id ORDER BY subs_id NULLS FIRST, cust_type_desc NULLS FIRST, cust_subtype_desc NULLS FIRST, lacci_id NULLS FIRST, lacci_closing_flag NULLS FIRST, lac NULLS FIRST, ci NULLS FIRST, node_type NULLS FIRST, area_sales NULLS FIRST, region_sales NULLS FIRST, branch NULLS FIRST, subbranch NULLS FIRST, cluster_sales NULLS FIRST, provinsi NULLS FIRST, kabupaten NULLS FIRST, kecamatan NULLS FIRST, kelurahan NULLS FIRST) AS r3 FROM e),
d2 AS (
  SELECT *, CASE WHEN r3 = 1 THEN rank() OVER (PARTITION BY r3 = 1, timestamp_r, msisdn, account, deltabalance
    ORDER BY event_date NULLS FIRST, file_name NULLS FIRST, rec_id NULLS FIRST) END AS r2
  FROM d3)
SELECT file_name, line_no, rec_id, lacci_id,
  CASE WHEN r3 > 1 THEN 'DUP3' WHEN r2 > 1 THEN 'DUP2' WHEN subs_id = '-99' OR lacci_id = '-99' OR lacci_closing_flag = '-1' OR cust_type_desc = 'NQ' OR cust_subtype_desc = 'NQ' OR lac = 'NQ' OR ci = 'NQ' OR node_type = 'NQ' OR area_sales = 'NQ' OR region_sales = 'NQ' OR branch = 'NQ' OR subbranch = 'NQ' OR cluster_sales = 'NQ' OR provinsi = 'NQ' OR kabupaten = 'NQ' OR kecamatan = 'NQ' OR kelurahan = 'NQ' THEN 'REJECT' ELSE 'GOOD' END AS outcome
FROM d2
