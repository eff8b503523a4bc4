-- Offer id: text before the first '#' of the consumed bonus, '' without one.
SELECT file_name, line_no,
  CASE WHEN bonus_consumed IS NULL THEN NULL
       WHEN strpos(bonus_consumed, '#') = 0 THEN ''
       ELSE substr(bonus_consumed, 1, strpos(bonus_consumed, '#') - 1) END AS offer_id
FROM usage_records
