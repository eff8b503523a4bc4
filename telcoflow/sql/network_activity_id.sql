-- Activity id: parsed event time as text, a dash, then the event id.
WITH u AS (
  SELECT file_name, line_no, event_id,
    CASE WHEN regexp_full_match(coalesce("timestamp", ''), '[0-9]{14}') THEN try_strptime("timestamp", '%Y%m%d%H%M%S') END AS ts
  FROM usage_records)
SELECT file_name, line_no, strftime(ts, '%Y-%m-%d %H:%M:%S') || '-' || event_id AS network_activity_id FROM u
