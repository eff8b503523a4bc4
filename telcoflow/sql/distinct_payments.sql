-- Distinct payment rows ignoring file and line, with copy count and first occurrence.
SELECT payment_timestamp, msisdn_1, bss_order_id, plan_id, plan_name, topping_id, topping_name, plan_price, payment_channel,
  cell_id, indicator_4g, future_string_1, future_string_2, future_string_3, future_string_4, future_string_5,
  future_string_6, future_string_7, future_string_8, future_string_9, future_string_10,
  count(*)::BIGINT AS copies,
  min({'f': file_name, 'l': line_no}).f AS first_file_name,
  min({'f': file_name, 'l': line_no}).l AS first_line_no
FROM payments
GROUP BY ALL
