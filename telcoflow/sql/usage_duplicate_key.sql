-- Duplicate-detection key of each valid usage row; members depend on whether it is a data event.
WITH v AS (SELECT * FROM usage_records WHERE "timestamp" IS NOT NULL AND a_party IS NOT NULL AND account_delta IS NOT NULL),
d AS (SELECT *, coalesce(contains(service_filter, 'GPRS'), false) AS is_data FROM v)
SELECT file_name, line_no,
  (CASE WHEN regexp_full_match("timestamp", '[0-9]{14}') THEN try_strptime("timestamp", '%Y%m%d%H%M%S') END)::TIMESTAMP AS key_timestamp_r,
  a_party AS key_a_party,
  CASE WHEN is_data THEN '' ELSE CASE WHEN eventtype = 'GPRS' OR b_party IS NULL OR b_party = '' THEN '0' ELSE b_party END END AS key_b_party,
  CASE WHEN is_data THEN '0' ELSE CASE WHEN callduration IS NULL OR trim(callduration) = '' THEN '0' ELSE callduration END END AS key_call_duration,
  CASE WHEN is_data THEN CASE WHEN chargingid IS NULL OR trim(chargingid) = '' THEN '0' ELSE chargingid END ELSE '' END AS key_charging_id,
  CASE WHEN is_data THEN total_volume ELSE '0' END AS key_total_volume,
  account_delta AS key_account_delta,
  bonus_consumed AS key_bonus_consumed
FROM d
