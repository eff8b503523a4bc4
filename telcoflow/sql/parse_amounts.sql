-- Top-up amounts as numbers; NULL for text that is not a number.
SELECT file_name, line_no,
  TRY_CAST(trim(recharge_amount) AS DECIMAL(20, 4)) AS recharge_amount,
  TRY_CAST(trim(deltabalance) AS DECIMAL(20, 4)) AS deltabalance,
  TRY_CAST(trim(balance_before) AS BIGINT) AS balance_before
FROM recharges
