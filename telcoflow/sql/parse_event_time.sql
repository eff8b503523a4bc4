-- Compact event time to a timestamp, its date and hour; NULL unless a real time.
WITH u AS (SELECT file_name, line_no, "timestamp" AS t FROM usage_records),
p AS (
  SELECT file_name, line_no,
    CASE WHEN regexp_full_match(coalesce(t, ''), '[0-9]{14}') THEN try_strptime(t, '%Y%m%d%H%M%S') END AS ts
  FROM u)
SELECT file_name, line_no, ts::TIMESTAMP AS timestamp_r, ts::DATE AS trx_date, hour(ts)::INTEGER AS trx_hour FROM p
