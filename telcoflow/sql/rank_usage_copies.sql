-- Later copies of each usage event with their rank and the first copy's file and line.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS rec_id
  FROM usage_records WHERE "timestamp" IS NOT NULL AND a_party IS NOT NULL AND account_delta IS NOT NULL),
k AS (
  SELECT file_name, line_no, rec_id,
    CASE WHEN regexp_full_match("timestamp", '[0-9]{14}') THEN try_strptime("timestamp", '%Y%m%d%H%M%S') END AS k1,
    a_party AS k2,
    CASE WHEN coalesce(contains(service_filter, 'GPRS'), false) THEN ''
         ELSE CASE WHEN eventtype = 'GPRS' OR b_party IS NULL OR b_party = '' THEN '0' ELSE b_party END END AS k3,
    CASE WHEN coalesce(contains(service_filter, 'GPRS'), false) THEN '0'
         ELSE CASE WHEN callduration IS NULL OR trim(callduration) = '' THEN '0' ELSE callduration END END AS k4,
    CASE WHEN coalesce(contains(service_filter, 'GPRS'), false)
         THEN CASE WHEN chargingid IS NULL OR trim(chargingid) = '' THEN '0' ELSE chargingid END ELSE '' END AS k5,
    CASE WHEN coalesce(contains(service_filter, 'GPRS'), false) THEN total_volume ELSE '0' END AS k6,
    account_delta AS k7, bonus_consumed AS k8
  FROM v),
r AS (
  SELECT file_name, line_no,
    row_number() OVER w::BIGINT AS rangking,
    first_value(file_name) OVER w AS first_file_name,
    first_value(line_no) OVER w AS first_line_no
  FROM k
  WINDOW w AS (PARTITION BY k1, k2, k3, k4, k5, k6, k7, k8 ORDER BY file_name, rec_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT file_name, line_no, rangking, first_file_name, first_line_no FROM r WHERE rangking > 1
