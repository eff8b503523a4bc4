-- Files holding events more than one day older than the file date.
WITH u AS (
  SELECT file_name,
    try_strptime(substr(file_name, 5, 8), '%Y%m%d')::DATE AS file_date,
    (CASE WHEN regexp_full_match(coalesce("timestamp", ''), '[0-9]{14}') THEN try_strptime("timestamp", '%Y%m%d%H%M%S') END)::DATE AS trx_date
  FROM usage_records),
d AS (SELECT file_name, date_diff('day', trx_date, file_date) AS days FROM u)
SELECT file_name, count(*)::BIGINT AS late_rows, max(days)::INTEGER AS max_days_late FROM d WHERE days > 1 GROUP BY file_name
