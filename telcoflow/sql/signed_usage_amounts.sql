-- Signed revenue and unapplied amount; credits negate the charged amount.
SELECT file_name, line_no,
  CASE WHEN account_delta IS NULL OR account_delta = '' THEN 0::DECIMAL(20, 4)
       WHEN upper(credit_indicator) = 'C' THEN -TRY_CAST(trim(account_delta) AS DECIMAL(20, 4))
       ELSE TRY_CAST(trim(account_delta) AS DECIMAL(20, 4)) END AS rev,
  CASE WHEN unapplied_amount IS NULL OR unapplied_amount = '' THEN 0::DECIMAL(20, 4)
       WHEN upper(credit_indicator) = 'C' THEN -TRY_CAST(trim(account_delta) AS DECIMAL(20, 4))
       ELSE TRY_CAST(trim(unapplied_amount) AS DECIMAL(20, 4)) END AS unapplied_amount
FROM usage_records
