-- Dense 1-based record id per file among valid usage rows, in line order.
SELECT file_name, line_no, row_number() OVER (PARTITION BY file_name ORDER BY line_no)::BIGINT AS rec_id
FROM usage_records
WHERE "timestamp" IS NOT NULL AND a_party IS NOT NULL AND account_delta IS NOT NULL
