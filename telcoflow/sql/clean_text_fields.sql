-- Codes with spaces trimmed; the compared ones folded to upper case.
SELECT file_name, line_no,
  upper(trim(recharge_method, ' ')) AS recharge_method_clean,
  upper(trim(credit_indicator, ' ')) AS credit_indicator_clean,
  trim(indicator_4g, ' ') AS indicator_4g_clean
FROM recharges
