-- Disposition of every payment line: REPEAT of an earlier normalised purchase, else the gate result.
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
ranked AS (
    SELECT h.*, row_number() OVER (PARTITION BY payment_timestamp, trx_date, trx_hour, msisdn, bss_order_id, plan_id, plan_name, topping_id,
      topping_name, plan_price, offer_id, payment_channel, cell_id, indicator_4g, future_string_1, future_string_2, future_string_3,
      bundling_id, future_string_5, future_string_6, future_string_7, future_string_8, future_string_9, future_string_10, trx_lacci,
      subs_id, cust_type_desc, cust_subtype_desc ORDER BY file_name, line_no) AS rn
    FROM h),
kept AS (SELECT * FROM ranked WHERE rn = 1)
SELECT file_name, line_no, CASE WHEN subs_id IN ('NQ', '-99') THEN 'REJECT' ELSE 'GOOD' END AS disposition FROM kept
UNION ALL
SELECT file_name, line_no, 'REPEAT' FROM ranked WHERE rn > 1
