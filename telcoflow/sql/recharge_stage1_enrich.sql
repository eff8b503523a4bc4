-- Recharge stage 1: one row per combination of matching subscriber, MTD, MM and routed cell rows.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no)::BIGINT AS rec_id
  FROM recharges WHERE "timestamp" IS NOT NULL AND msisdn IS NOT NULL AND deltabalance IS NOT NULL),
r AS (
  SELECT file_name, line_no, rec_id, msisdn,
    (CASE WHEN regexp_full_match("timestamp", '[0-9]{14}') THEN try_strptime("timestamp", '%Y%m%d%H%M%S') END)::DATE AS trx_date,
    CASE WHEN trim(indicator_4g) IN ('129', '130') THEN 'ECI' WHEN trim(indicator_4g) IN ('128', '131') THEN 'CGI' ELSE 'LACCI' END AS kt,
    CASE WHEN trim(indicator_4g) IN ('129', '130') THEN regexp_replace(substr(trim(a_number_location), 11, 7), '^0+', '') || '|' || substr(trim(a_number_location), 18, 3)
         WHEN trim(indicator_4g) IN ('128', '131') THEN trim(a_number_location)
         ELSE regexp_replace(substr(trim(a_number_location), 6, 5), '^0+', '') || '|' || substr(trim(a_number_location), 11, 5) END AS trx_lacci
  FROM v),
idx AS (
  SELECT 'ECI' AS kt, eci AS ck, lacci_id, area_sales FROM cells WHERE eci IS NOT NULL
  UNION ALL SELECT 'CGI', cgi_post, lacci_id, area_sales FROM cells WHERE cgi_post IS NOT NULL
  UNION ALL SELECT 'LACCI', lacci_id, lacci_id, area_sales FROM cells WHERE lacci_id IS NOT NULL),
j AS (
  SELECT r.*, s.msisdn IS NOT NULL AS s_hit,
    CASE WHEN s.msisdn IS NULL THEN '-99' ELSE s.subs_id END AS subs_id,
    CASE WHEN s.msisdn IS NULL THEN 'NQ' ELSE s.cust_type_desc END AS cust_type_desc,
    c.ck IS NOT NULL AS c_hit, c.lacci_id AS c_id, c.area_sales AS c_area
  FROM r
  LEFT JOIN subscribers s ON s.msisdn = r.msisdn
  LEFT JOIN idx c ON c.kt = r.kt AND c.ck = r.trx_lacci),
h AS (
  SELECT j.*, a.subs_id IS NOT NULL AS a_hit, a.lacci_id AS a_id, coalesce(a.lacci_area_name, 'UNKNOWN') AS a_area,
    b.subs_id IS NOT NULL AS b_hit, b.lacci_id AS b_id, coalesce(b.lacci_area_name, 'UNKNOWN') AS b_area
  FROM j
  LEFT JOIN location_mtd a ON j.subs_id <> '-99' AND a.subs_id = j.subs_id AND a.msisdn = j.msisdn
  LEFT JOIN location_mm b ON j.subs_id <> '-99' AND b.subs_id = j.subs_id AND b.msisdn = j.msisdn)
SELECT file_name, line_no, rec_id, trx_date, msisdn, subs_id, cust_type_desc, trx_lacci,
  CASE WHEN c_hit AND c_area IS NOT NULL AND c_area <> 'UNKNOWN' THEN c_id
       WHEN a_hit AND a_area <> 'UNKNOWN' THEN a_id
       WHEN b_hit AND b_area <> 'UNKNOWN' THEN b_id ELSE '-99' END AS lacci_id,
  CASE WHEN c_hit AND c_area IS NOT NULL AND c_area <> 'UNKNOWN' THEN '0'
       WHEN a_hit AND a_area <> 'UNKNOWN' THEN '1'
       WHEN b_hit AND b_area <> 'UNKNOWN' THEN '2' ELSE '-1' END AS lacci_closing_flag,
  'NODUP' AS flag_status
FROM h
