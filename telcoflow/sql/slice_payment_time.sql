-- Payment date and time of day cut from the timestamp text.
SELECT file_name, line_no, substr(payment_timestamp, 1, 10) AS trx_date, substr(payment_timestamp, 12, 8) AS trx_hour,
  substr(payment_timestamp, 1, 10) AS event_date
FROM payments
