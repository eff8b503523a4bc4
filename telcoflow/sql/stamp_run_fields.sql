-- Constant run fields stamped on every usage row (default run parameters).
SELECT file_name, line_no, 'BRAND' AS brand, 'REGULER/CHG' AS sitename, 'telcoflow' AS load_user,
  '0' AS number_of_reroutings, '0' AS discount_amount, '0' AS retry_count, '1' AS pre_post_flag, '' AS retry_ts
FROM usage_records
