-- Subscriber id and types of each payment; misses and NULL types become -99 / UNKNOWN.
WITH s AS (
  SELECT msisdn, subs_id, cust_type_desc, cust_subtype_desc,
    row_number() OVER (PARTITION BY msisdn ORDER BY trx_date DESC NULLS LAST, subs_id NULLS FIRST,
      cust_type_desc NULLS FIRST, cust_subtype_desc NULLS FIRST) AS rn
  FROM subscribers WHERE msisdn IS NOT NULL)
SELECT p.file_name, p.line_no,
  coalesce(s.subs_id, '-99') AS subs_id,
  coalesce(s.cust_type_desc, 'UNKNOWN') AS cust_type_desc,
  coalesce(s.cust_subtype_desc, 'UNKNOWN') AS cust_subtype_desc
FROM payments p LEFT JOIN (SELECT * FROM s WHERE rn = 1) s ON p.msisdn_1 = s.msisdn
