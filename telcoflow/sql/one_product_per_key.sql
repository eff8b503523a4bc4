-- One product per rkey: latest updated_date, then the least row in layout order.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY rkey ORDER BY updated_date DESC NULLS LAST,
    trx_date NULLS FIRST, mapping_key_type NULLS FIRST, service_type NULLS FIRST, l1_name NULLS FIRST, l2_name NULLS FIRST,
    l3_name NULLS FIRST, l4_name NULLS FIRST, price NULLS FIRST, product_name NULLS FIRST, plan_type NULLS FIRST,
    plan_service NULLS FIRST, quota_value NULLS FIRST, quota_unit NULLS FIRST, validity_value NULLS FIRST,
    validity_unit NULLS FIRST, vascode_type NULLS FIRST, file_id NULLS FIRST, load_ts NULLS FIRST, load_user NULLS FIRST,
    event_date NULLS FIRST, product_category NULLS FIRST, future_string_1 NULLS FIRST, future_string_2 NULLS FIRST,
    future_string_3 NULLS FIRST) AS rn
  FROM products WHERE rkey IS NOT NULL)
SELECT rkey, updated_date, service_type, mapping_key_type, product_name, l1_name, l2_name, l3_name, l4_name FROM ranked WHERE rn = 1
