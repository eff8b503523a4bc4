-- Product labels of 2_/3_ usage: the other party, then the offer, then the service filter.
WITH u AS (
  SELECT file_name, line_no, substr(service_filter, 1, 2) AS route, service_filter,
    CASE WHEN eventtype = 'GPRS' OR b_party IS NULL OR b_party = '' THEN '0' ELSE b_party END AS b_party,
    CASE WHEN bonus_consumed IS NULL THEN NULL WHEN strpos(bonus_consumed, '#') = 0 THEN ''
         ELSE substr(bonus_consumed, 1, strpos(bonus_consumed, '#') - 1) END AS offer_id
  FROM usage_records WHERE starts_with(service_filter, '2_') OR starts_with(service_filter, '3_')),
best AS (
  SELECT service_type AS route, rkey, l1_name, l2_name, l3_name, l4_name,
    row_number() OVER (PARTITION BY service_type, rkey ORDER BY updated_date DESC NULLS LAST, l4_name NULLS FIRST,
      l1_name NULLS FIRST, l2_name NULLS FIRST, l3_name NULLS FIRST) AS rn
  FROM products WHERE service_type IN ('2_', '3_') AND product_name IS NOT NULL AND rkey IS NOT NULL),
b AS (SELECT * FROM best WHERE rn = 1),
j AS (
  SELECT u.file_name, u.line_no,
    CASE WHEN p1.rkey IS NOT NULL THEN 'b_party' WHEN p2.rkey IS NOT NULL THEN 'offer_id' WHEN p3.rkey IS NOT NULL THEN 'service_filter' END AS matched_on,
    coalesce(p1.l1_name, p2.l1_name, p3.l1_name) AS l1, coalesce(p1.l2_name, p2.l2_name, p3.l2_name) AS l2,
    coalesce(p1.l3_name, p2.l3_name, p3.l3_name) AS l3, coalesce(p1.l4_name, p2.l4_name, p3.l4_name) AS l4,
    CASE WHEN p1.rkey IS NOT NULL THEN p1.l1_name WHEN p2.rkey IS NOT NULL THEN p2.l1_name WHEN p3.rkey IS NOT NULL THEN p3.l1_name ELSE 'NQ' END AS l1_name,
    CASE WHEN p1.rkey IS NOT NULL THEN p1.l2_name WHEN p2.rkey IS NOT NULL THEN p2.l2_name WHEN p3.rkey IS NOT NULL THEN p3.l2_name ELSE 'NQ' END AS l2_name,
    CASE WHEN p1.rkey IS NOT NULL THEN p1.l3_name WHEN p2.rkey IS NOT NULL THEN p2.l3_name WHEN p3.rkey IS NOT NULL THEN p3.l3_name ELSE 'NQ' END AS l3_name,
    CASE WHEN p1.rkey IS NOT NULL THEN p1.l4_name WHEN p2.rkey IS NOT NULL THEN p2.l4_name WHEN p3.rkey IS NOT NULL THEN p3.l4_name ELSE 'NQ' END AS l4_name
  FROM u
  LEFT JOIN b p1 ON p1.route = u.route AND p1.rkey = u.b_party
  LEFT JOIN b p2 ON p2.route = u.route AND p2.rkey = u.offer_id
  LEFT JOIN b p3 ON p3.route = u.route AND p3.rkey = u.service_filter)
SELECT file_name, line_no, matched_on, l1_name, l2_name, l3_name, l4_name FROM j
