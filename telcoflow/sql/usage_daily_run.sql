-- Disposition of every usage line: INVALID, DUP, or the gate result of a non-duplicate.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no)::BIGINT AS rec_id
  FROM usage_records WHERE "timestamp" IS NOT NULL AND a_party IS NOT NULL AND account_delta IS NOT NULL),
u AS (
  SELECT file_name, line_no, rec_id, a_party, a_party AS msisdn, service_filter, vas_code, account_delta, bonus_consumed, total_volume,
    CASE WHEN regexp_full_match("timestamp", '[0-9]{14}') THEN try_strptime("timestamp", '%Y%m%d%H%M%S') END AS timestamp_r,
    CASE WHEN eventtype = 'GPRS' OR b_party IS NULL OR b_party = '' THEN '0' ELSE b_party END AS b_party,
    CASE WHEN callduration IS NULL OR trim(callduration) = '' THEN '0' ELSE callduration END AS call_duration,
    CASE WHEN chargingid IS NULL OR trim(chargingid) = '' THEN '0' ELSE chargingid END AS charging_id,
    CASE WHEN bonus_consumed IS NULL THEN NULL WHEN strpos(bonus_consumed, '#') = 0 THEN ''
         ELSE substr(bonus_consumed, 1, strpos(bonus_consumed, '#') - 1) END AS offer_id,
    CASE WHEN trim(future_string3) IN ('129', '130') THEN 'ECI' ELSE 'LACCI' END AS kt,
    CASE WHEN trim(future_string3) IN ('129', '130') THEN regexp_replace(substr(cell_id, 11, 7), '^0+', '') || '|' || substr(cell_id, 18, 3)
         ELSE regexp_replace(substr(cell_id, 6, 5), '^0+', '') || '|' || substr(cell_id, 11, 5) END AS trx_lacci
  FROM v),
s AS (
  SELECT msisdn, subs_id, cust_type_desc, cust_subtype_desc, row_number() OVER (PARTITION BY msisdn ORDER BY trx_date DESC NULLS LAST,
    subs_id NULLS FIRST, cust_type_desc NULLS FIRST, cust_subtype_desc NULLS FIRST) AS rn
  FROM subscribers WHERE msisdn IS NOT NULL),
us AS (
  SELECT u.*, CASE WHEN s.msisdn IS NULL THEN '-99' ELSE s.subs_id END AS subs_id,
    CASE WHEN s.msisdn IS NULL THEN 'NQ' ELSE s.cust_type_desc END AS cust_type_desc,
    CASE WHEN s.msisdn IS NULL THEN 'NQ' ELSE s.cust_subtype_desc END AS cust_subtype_desc
  FROM u LEFT JOIN (SELECT * FROM s WHERE rn = 1) s ON s.msisdn = u.msisdn),
mtd AS (SELECT *, row_number() OVER (PARTITION BY subs_id, msisdn ORDER BY trx_date DESC NULLS LAST, lacci_id NULLS FIRST, lacci_area_name NULLS FIRST, lacci_branch NULLS FIRST, lacci_ci NULLS FIRST, lacci_cluster_sales NULLS FIRST, lacci_kabupaten NULLS FIRST, lacci_kecamatan NULLS FIRST, lacci_kelurahan NULLS FIRST, lacci_lac NULLS FIRST, lacci_node NULLS FIRST, lacci_provinsi NULLS FIRST, lacci_region_sales NULLS FIRST, lacci_subbranch NULLS FIRST) AS rn
  FROM location_mtd WHERE subs_id IS NOT NULL AND msisdn IS NOT NULL),
mm AS (SELECT *, row_number() OVER (PARTITION BY subs_id, msisdn ORDER BY mm_date DESC NULLS LAST, lacci_id NULLS FIRST, lacci_area_name NULLS FIRST, lacci_branch NULLS FIRST, lacci_ci NULLS FIRST, lacci_cluster_sales NULLS FIRST, lacci_kabupaten NULLS FIRST, lacci_kecamatan NULLS FIRST, lacci_kelurahan NULLS FIRST, lacci_lac NULLS FIRST, lacci_node NULLS FIRST, lacci_provinsi NULLS FIRST, lacci_region_sales NULLS FIRST, lacci_subbranch NULLS FIRST) AS rn
  FROM location_mm WHERE subs_id IS NOT NULL AND msisdn IS NOT NULL),
idx AS (
  SELECT 'ECI' AS kt, eci AS ck, * FROM cells WHERE eci IS NOT NULL
  UNION ALL SELECT 'LACCI', lacci_id, * FROM cells WHERE lacci_id IS NOT NULL),
cb AS (SELECT *, row_number() OVER (PARTITION BY kt, ck ORDER BY file_date DESC NULLS LAST, lacci_id NULLS FIRST, area_sales NULLS FIRST, branch NULLS FIRST, ci NULLS FIRST, cluster_sales NULLS FIRST, kabupaten NULLS FIRST, kecamatan NULLS FIRST, kelurahan NULLS FIRST, lac NULLS FIRST, node NULLS FIRST, provinsi NULLS FIRST, region_sales NULLS FIRST, subbranch NULLS FIRST) AS rn FROM idx),
h AS (
  SELECT us.*, c.ck IS NOT NULL AS c_hit, c.lacci_id AS c_id, c.area_sales AS c_area, c.lac AS c_lac, c.ci AS c_ci, c.node AS c_node_type, c.area_sales AS c_area_sales, c.region_sales AS c_region_sales, c.branch AS c_branch, c.subbranch AS c_subbranch, c.cluster_sales AS c_cluster_sales, c.provinsi AS c_provinsi, c.kabupaten AS c_kabupaten, c.kecamatan AS c_kecamatan, c.kelurahan AS c_kelurahan,
    a.subs_id IS NOT NULL AS a_hit, a.lacci_id AS a_id, coalesce(a.lacci_area_name, 'UNKNOWN') AS a_area, a.lacci_lac AS a_lac, a.lacci_ci AS a_ci, a.lacci_node AS a_node_type, a.lacci_area_name AS a_area_sales, a.lacci_region_sales AS a_region_sales, a.lacci_branch AS a_branch, a.lacci_subbranch AS a_subbranch, a.lacci_cluster_sales AS a_cluster_sales, a.lacci_provinsi AS a_provinsi, a.lacci_kabupaten AS a_kabupaten, a.lacci_kecamatan AS a_kecamatan, a.lacci_kelurahan AS a_kelurahan,
    b.subs_id IS NOT NULL AS b_hit, b.lacci_id AS b_id, coalesce(b.lacci_area_name, 'UNKNOWN') AS b_area, b.lacci_lac AS b_lac, b.lacci_ci AS b_ci, b.lacci_node AS b_node_type, b.lacci_area_name AS b_area_sales, b.lacci_region_sales AS b_region_sales, b.lacci_branch AS b_branch, b.lacci_subbranch AS b_subbranch, b.lacci_cluster_sales AS b_cluster_sales, b.lacci_provinsi AS b_provinsi, b.lacci_kabupaten AS b_kabupaten, b.lacci_kecamatan AS b_kecamatan, b.lacci_kelurahan AS b_kelurahan
  FROM us
  LEFT JOIN (SELECT * FROM cb WHERE rn = 1) c ON c.kt = us.kt AND c.ck = us.trx_lacci AND us.trx_lacci NOT IN ('', '|')
  LEFT JOIN (SELECT * FROM mtd WHERE rn = 1) a ON us.subs_id <> '-99' AND a.subs_id = us.subs_id AND a.msisdn = us.msisdn
  LEFT JOIN (SELECT * FROM mm WHERE rn = 1) b ON us.subs_id <> '-99' AND b.subs_id = us.subs_id AND b.msisdn = us.msisdn),
e AS (
  SELECT file_name, line_no, rec_id, timestamp_r, a_party, b_party, call_duration, charging_id, total_volume, account_delta,
    bonus_consumed, service_filter, vas_code, offer_id, subs_id, cust_type_desc, cust_subtype_desc,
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
cand AS (
  SELECT '1_' AS route, * FROM products WHERE mapping_key_type IS NULL
  UNION ALL SELECT '5_', * FROM products WHERE service_type = '5_'
  UNION ALL SELECT service_type, * FROM products WHERE service_type IN ('2_', '3_') AND product_name IS NOT NULL),
pb AS (
  SELECT route, rkey, l1_name, l2_name, l3_name, l4_name, row_number() OVER (PARTITION BY route, rkey ORDER BY updated_date DESC NULLS LAST,
    l4_name NULLS FIRST, l1_name NULLS FIRST, l2_name NULLS FIRST, l3_name NULLS FIRST) AS rn
  FROM cand WHERE rkey IS NOT NULL),
p AS (SELECT * FROM pb WHERE rn = 1),
bonus AS (SELECT substr(trim(l4), 4, 8) AS k, min(l4) AS l4 FROM bonus_catalogue WHERE l4 IS NOT NULL GROUP BY 1),
pr AS (
  SELECT e.*, CASE WHEN substr(service_filter, 1, 2) IN ('1_', '2_', '3_', '5_') THEN substr(service_filter, 1, 2) END AS route FROM e),
lab AS (
  SELECT pr.*,
    CASE WHEN pr.route IS NULL THEN '' WHEN coalesce(p1.rkey, p2.rkey, p3.rkey) IS NULL THEN 'NQ'
         WHEN p1.rkey IS NOT NULL THEN p1.l1_name WHEN p2.rkey IS NOT NULL THEN p2.l1_name ELSE p3.l1_name END AS l1_name,
    CASE WHEN pr.route IS NULL THEN '' WHEN coalesce(p1.rkey, p2.rkey, p3.rkey) IS NULL THEN 'NQ'
         WHEN p1.rkey IS NOT NULL THEN p1.l2_name WHEN p2.rkey IS NOT NULL THEN p2.l2_name ELSE p3.l2_name END AS l2_name,
    CASE WHEN pr.route IS NULL THEN '' WHEN coalesce(p1.rkey, p2.rkey, p3.rkey) IS NULL THEN 'NQ'
         WHEN p1.rkey IS NOT NULL THEN p1.l3_name WHEN p2.rkey IS NOT NULL THEN p2.l3_name ELSE p3.l3_name END AS l3_name,
    CASE WHEN pr.route IS NULL THEN '' WHEN coalesce(p1.rkey, p2.rkey, p3.rkey) IS NULL THEN 'NQ'
         WHEN p1.rkey IS NOT NULL THEN p1.l4_name WHEN p2.rkey IS NOT NULL THEN p2.l4_name ELSE p3.l4_name END AS l4_name,
    coalesce(bn.l4, '') AS productline_bonus_l4
  FROM pr
  LEFT JOIN p p1 ON p1.route = pr.route AND p1.rkey = CASE WHEN pr.route = '1_' THEN pr.offer_id WHEN pr.route = '5_' THEN pr.vas_code ELSE pr.b_party END
  LEFT JOIN p p2 ON pr.route IN ('2_', '3_') AND p2.route = pr.route AND p2.rkey = pr.offer_id
  LEFT JOIN p p3 ON pr.route IN ('2_', '3_') AND p3.route = pr.route AND p3.rkey = pr.service_filter
  LEFT JOIN bonus bn ON bn.k = substr(trim(pr.offer_id), 3, 8)),
d AS (
  SELECT lab.*, coalesce(contains(service_filter, 'GPRS'), false) AS is_data FROM lab),
r AS (
  SELECT d.*, row_number() OVER (PARTITION BY timestamp_r, a_party,
      CASE WHEN is_data THEN '' ELSE b_party END, CASE WHEN is_data THEN '0' ELSE call_duration END,
      CASE WHEN is_data THEN charging_id ELSE '' END, CASE WHEN is_data THEN total_volume ELSE '0' END,
      account_delta, bonus_consumed
    ORDER BY file_name, rec_id) AS rk
  FROM d)
SELECT file_name, line_no, CASE WHEN rk > 1 THEN 'DUP' WHEN subs_id IS NULL OR trim(subs_id) = '-99' OR cust_type_desc IS NULL OR trim(cust_type_desc) = 'NQ' OR cust_subtype_desc IS NULL OR trim(cust_subtype_desc) = 'NQ' OR lacci_id IS NULL OR trim(lacci_id) = '-99' OR lacci_closing_flag IS NULL OR trim(lacci_closing_flag) = '-1' OR lac IS NULL OR trim(lac) = 'NQ' OR ci IS NULL OR trim(ci) = 'NQ' OR node_type IS NULL OR trim(node_type) = 'NQ' OR area_sales IS NULL OR trim(area_sales) = 'NQ' OR region_sales IS NULL OR trim(region_sales) = 'NQ' OR branch IS NULL OR trim(branch) = 'NQ' OR subbranch IS NULL OR trim(subbranch) = 'NQ' OR cluster_sales IS NULL OR trim(cluster_sales) = 'NQ' OR provinsi IS NULL OR trim(provinsi) = 'NQ' OR kabupaten IS NULL OR trim(kabupaten) = 'NQ' OR kecamatan IS NULL OR trim(kecamatan) = 'NQ' OR kelurahan IS NULL OR trim(kelurahan) = 'NQ' OR l4_name IS NULL OR trim(l4_name) = 'NQ' OR l3_name IS NULL OR trim(l3_name) = 'NQ' OR l2_name IS NULL OR trim(l2_name) = 'NQ' OR l1_name IS NULL OR trim(l1_name) = 'NQ' THEN 'REJECT' ELSE 'GOOD' END AS disposition
FROM r
UNION ALL
SELECT file_name, line_no, 'INVALID' FROM usage_records WHERE "timestamp" IS NULL OR a_party IS NULL OR account_delta IS NULL
