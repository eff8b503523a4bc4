-- Payment product labels by the product's mapping key, or its rkey when that is empty.
WITH p AS (
  SELECT file_name, line_no, CASE WHEN plan_id = 'PKSPECIAL1' THEN future_string_1 ELSE coalesce(plan_id, topping_id) END AS offer_id
  FROM payments),
k AS (
  SELECT CASE WHEN mapping_key_type IS NULL OR mapping_key_type = '' THEN rkey ELSE mapping_key_type END AS mkey,
    updated_date, l1_name, l2_name, l3_name, l4_name FROM products),
best AS (
  SELECT *, row_number() OVER (PARTITION BY mkey ORDER BY updated_date DESC NULLS LAST, l4_name NULLS FIRST,
    l1_name NULLS FIRST, l2_name NULLS FIRST, l3_name NULLS FIRST) AS rn
  FROM k WHERE mkey IS NOT NULL)
SELECT p.file_name, p.line_no, b.l1_name, b.l2_name, b.l3_name, b.l4_name
FROM p LEFT JOIN (SELECT * FROM best WHERE rn = 1) b ON b.mkey = p.offer_id
