-- OK when the time, number and amount are present (blanks pass), else MISSING.
SELECT file_name, line_no,
  CASE WHEN "timestamp" IS NOT NULL AND a_party IS NOT NULL AND account_delta IS NOT NULL THEN 'OK' ELSE 'MISSING' END AS "check"
FROM usage_records
