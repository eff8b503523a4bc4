-- Payment offer: the carried offer for the special plan, else the plan, else the topping.
SELECT file_name, line_no,
  CASE WHEN plan_id = 'PKSPECIAL1' THEN future_string_1 ELSE coalesce(plan_id, topping_id) END AS offer_id
FROM payments
