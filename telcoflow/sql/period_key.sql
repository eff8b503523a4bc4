-- Event date of each top-up as yyyyMMdd.
SELECT file_name, line_no,
  strftime(CASE WHEN regexp_full_match(coalesce("timestamp", ''), '[0-9]{14}') THEN try_strptime("timestamp", '%Y%m%d%H%M%S') END, '%Y%m%d') AS period
FROM recharges
