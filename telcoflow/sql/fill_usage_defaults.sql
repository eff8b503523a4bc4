-- Missing usage measures and identifiers defaulted to '0'.
SELECT file_name, line_no,
  coalesce(imsi, '0') AS imsi,
  CASE WHEN callduration IS NULL OR trim(callduration) = '' THEN '0' ELSE callduration END AS call_duration,
  CASE WHEN chargingid IS NULL OR trim(chargingid) = '' THEN '0' ELSE chargingid END AS charging_id,
  CASE WHEN charge_including_free_allowance IS NULL OR trim(charge_including_free_allowance) = '' THEN '0' ELSE charge_including_free_allowance END AS cifa,
  CASE WHEN account_balance IS NULL OR trim(account_balance) = '' THEN '0' ELSE account_balance END AS account_balance,
  CASE WHEN rounded_duration IS NULL OR trim(rounded_duration) = '' THEN '0' ELSE rounded_duration END AS rounded_duration
FROM usage_records
