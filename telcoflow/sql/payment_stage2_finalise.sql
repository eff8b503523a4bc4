-- Payment stage 2: repeats removed on the normalised purchase, key substituted and resolved, product labels, gate.
WITH s AS (
  SELECT msisdn, subs_id, cust_type_desc, cust_subtype_desc, row_number() OVER (PARTITION BY msisdn ORDER BY trx_date DESC NULLS LAST,
    subs_id NULLS FIRST, cust_type_desc NULLS FIRST, cust_subtype_desc NULLS FIRST) AS rn
  FROM subscribers WHERE msisdn IS NOT NULL),
k AS (
  SELECT p.*, trim(indicator_4g) AS radio,
    CASE WHEN trim(indicator_4g) IN ('129', '130') THEN regexp_replace(substr(cell_id, 10, 7), '^0', '') || '_' || regexp_replace(substr(cell_id, 17), '^0', '')
         WHEN trim(indicator_4g) IN ('128', '131') THEN cell_id
         ELSE regexp_replace(substr(cell_id, 5, 5), '^0', '') || '_' || regexp_replace(substr(cell_id, 10), '^0', '') END AS cell_out
  FROM payments p),
h AS (
  SELECT k.file_name, k.line_no,
    k.payment_timestamp, substr(k.payment_timestamp, 1, 10) AS trx_date, substr(k.payment_timestamp, 12, 8) AS trx_hour, k.msisdn_1 AS msisdn,
    k.bss_order_id, k.plan_id, k.plan_name, k.topping_id, k.topping_name,
    CASE WHEN k.plan_price IS NULL OR k.plan_price = 'NQ' THEN '' ELSE k.plan_price END AS plan_price,
    CASE WHEN k.plan_id = 'PKSPECIAL1' THEN k.future_string_1 ELSE coalesce(k.plan_id, k.topping_id) END AS offer_id,
    k.payment_channel, k.cell_out AS cell_id, k.indicator_4g, k.future_string_1, k.future_string_2, k.future_string_3,
    k.future_string_4 AS bundling_id, k.future_string_5, k.future_string_6, k.future_string_7, k.future_string_8, k.future_string_9, k.future_string_10,
    CASE WHEN k.radio IN ('128', '131') THEN k.cell_id ELSE replace(k.cell_out, '_', '|') END AS trx_lacci,
    coalesce(s.subs_id, '-99') AS subs_id, coalesce(s.cust_type_desc, 'UNKNOWN') AS cust_type_desc, coalesce(s.cust_subtype_desc, 'UNKNOWN') AS cust_subtype_desc
  FROM k LEFT JOIN (SELECT * FROM s WHERE rn = 1) s ON s.msisdn = k.msisdn_1),
kept AS (
  SELECT * FROM (
    SELECT h.*, row_number() OVER (PARTITION BY payment_timestamp, trx_date, trx_hour, msisdn, bss_order_id, plan_id, plan_name, topping_id,
      topping_name, plan_price, offer_id, payment_channel, cell_id, indicator_4g, future_string_1, future_string_2, future_string_3,
      bundling_id, future_string_5, future_string_6, future_string_7, future_string_8, future_string_9, future_string_10, trx_lacci,
      subs_id, cust_type_desc, cust_subtype_desc ORDER BY file_name, line_no) AS rn
    FROM h) WHERE rn = 1),
mtd AS (SELECT subs_id, lacci_id, row_number() OVER (PARTITION BY subs_id ORDER BY trx_date DESC NULLS LAST, lacci_id NULLS FIRST) AS rn FROM location_mtd WHERE subs_id IS NOT NULL),
mm AS (SELECT subs_id, lacci_id, row_number() OVER (PARTITION BY subs_id ORDER BY mm_date DESC NULLS LAST, lacci_id NULLS FIRST) AS rn FROM location_mm WHERE subs_id IS NOT NULL),
sub AS (
  SELECT kept.*, a.lacci_id AS mtd_key, b.lacci_id AS mm_key,
    CASE WHEN kept.trx_lacci IS NOT NULL AND kept.trx_lacci NOT IN ('', '|') THEN kept.trx_lacci
         WHEN a.lacci_id IS NOT NULL THEN a.lacci_id WHEN b.lacci_id IS NOT NULL THEN b.lacci_id ELSE kept.trx_lacci END AS cell_key
  FROM kept LEFT JOIN (SELECT * FROM mtd WHERE rn = 1) a ON a.subs_id = kept.subs_id
            LEFT JOIN (SELECT * FROM mm WHERE rn = 1) b ON b.subs_id = kept.subs_id),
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
  SELECT sub.file_name, sub.line_no, sub.subs_id, sub.offer_id, sub.cell_key, sub.mtd_key, sub.mm_key, count(b.pr) AS hits,
    arg_min(b.lacci_id, b.pr) AS lacci_id, arg_min(b.area_sales, b.pr) AS area_sales
  FROM sub LEFT JOIN (SELECT * FROM best WHERE rn = 1) b ON b.ck = sub.cell_key
  GROUP BY sub.file_name, sub.line_no, sub.subs_id, sub.offer_id, sub.cell_key, sub.mtd_key, sub.mm_key),
prod AS (
  SELECT CASE WHEN mapping_key_type IS NULL OR mapping_key_type = '' THEN rkey ELSE mapping_key_type END AS mkey, l1_name, l4_name,
    row_number() OVER (PARTITION BY CASE WHEN mapping_key_type IS NULL OR mapping_key_type = '' THEN rkey ELSE mapping_key_type END
      ORDER BY updated_date DESC NULLS LAST, l4_name NULLS FIRST, l1_name NULLS FIRST, l2_name NULLS FIRST, l3_name NULLS FIRST) AS rn
  FROM products)
SELECT hit.file_name, hit.line_no,
  CASE WHEN hits > 0 AND cell_key <> '-99' AND area_sales IS NOT NULL AND area_sales <> 'UNKNOWN' THEN lacci_id ELSE '-99' END AS lacci_id,
  CASE WHEN hits > 0 AND cell_key <> '-99' AND area_sales IS NOT NULL AND area_sales <> 'UNKNOWN'
       THEN CASE WHEN cell_key = mtd_key THEN '1' WHEN cell_key = mm_key THEN '2' ELSE '0' END ELSE '-1' END AS lacci_closing_flag,
  pr.l4_name, pr.l1_name,
  CASE WHEN hit.subs_id IN ('NQ', '-99') THEN 'REJECT' ELSE 'GOOD' END AS status
-- subs_id is always filled (a miss is -99), so it is the first present gate attribute.
FROM hit LEFT JOIN (SELECT * FROM prod WHERE rn = 1 AND mkey IS NOT NULL) pr ON pr.mkey = hit.offer_id
