-- Subscriber id and types of each top-up by exact number; sentinels on a miss.
WITH s AS (
  SELECT msisdn, subs_id, cust_type_desc, cust_subtype_desc,
    row_number() OVER (PARTITION BY msisdn ORDER BY trx_date DESC NULLS LAST, subs_id NULLS FIRST,
      cust_type_desc NULLS FIRST, cust_subtype_desc NULLS FIRST) AS rn
  FROM subscribers WHERE msisdn IS NOT NULL)
SELECT r.file_name, r.line_no,
  CASE WHEN s.msisdn IS NULL THEN '-99' ELSE s.subs_id END AS subs_id,
  CASE WHEN s.msisdn IS NULL THEN 'NQ' ELSE s.cust_type_desc END AS cust_type_desc,
  CASE WHEN s.msisdn IS NULL THEN 'NQ' ELSE s.cust_subtype_desc END AS cust_subtype_desc
FROM recharges r LEFT JOIN (SELECT * FROM s WHERE rn = 1) s ON r.msisdn = s.msisdn
