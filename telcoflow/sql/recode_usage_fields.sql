-- Roaming flag to 1/0; other party to '0' for GPRS events or when missing.
SELECT file_name, line_no,
  CASE WHEN roamingflag = 'Y' THEN '1' ELSE '0' END AS roaming_flag,
  CASE WHEN eventtype = 'GPRS' OR b_party IS NULL OR b_party = '' THEN '0' ELSE b_party END AS b_party
FROM usage_records
