-- Product labels of 1_ (by offer, no mapping key) and 5_ (by VAS code, service type 5_) usage.
WITH u AS (
  SELECT file_name, line_no, substr(service_filter, 1, 2) AS route,
    CASE WHEN starts_with(service_filter, '1_') THEN
           CASE WHEN bonus_consumed IS NULL THEN NULL WHEN strpos(bonus_consumed, '#') = 0 THEN ''
                ELSE substr(bonus_consumed, 1, strpos(bonus_consumed, '#') - 1) END
         ELSE vas_code END AS k
  FROM usage_records WHERE starts_with(service_filter, '1_') OR starts_with(service_filter, '5_')),
c AS (
  SELECT '1_' AS route, rkey, updated_date, l1_name, l2_name, l3_name, l4_name FROM products WHERE mapping_key_type IS NULL
  UNION ALL SELECT '5_', rkey, updated_date, l1_name, l2_name, l3_name, l4_name FROM products WHERE service_type = '5_'),
best AS (
  SELECT *, row_number() OVER (PARTITION BY route, rkey ORDER BY updated_date DESC NULLS LAST, l4_name NULLS FIRST,
    l1_name NULLS FIRST, l2_name NULLS FIRST, l3_name NULLS FIRST) AS rn
  FROM c WHERE rkey IS NOT NULL)
SELECT u.file_name, u.line_no,
  coalesce(b.l1_name, CASE WHEN b.rkey IS NULL THEN 'NQ' END) AS l1_name,
  coalesce(b.l2_name, CASE WHEN b.rkey IS NULL THEN 'NQ' END) AS l2_name,
  coalesce(b.l3_name, CASE WHEN b.rkey IS NULL THEN 'NQ' END) AS l3_name,
  coalesce(b.l4_name, CASE WHEN b.rkey IS NULL THEN 'NQ' END) AS l4_name
FROM u LEFT JOIN (SELECT * FROM best WHERE rn = 1) b ON b.route = u.route AND b.rkey = u.k
