-- Bonus product line of each usage event: the least l4 whose digits match the offer's.
WITH u AS (
  SELECT file_name, line_no,
    CASE WHEN bonus_consumed IS NULL THEN NULL WHEN strpos(bonus_consumed, '#') = 0 THEN ''
         ELSE substr(bonus_consumed, 1, strpos(bonus_consumed, '#') - 1) END AS offer_id
  FROM usage_records),
b AS (SELECT substr(trim(l4), 4, 8) AS k, min(l4) AS l4 FROM bonus_catalogue WHERE l4 IS NOT NULL GROUP BY 1)
SELECT u.file_name, u.line_no, u.offer_id, coalesce(b.l4, '') AS productline_bonus_l4
FROM u LEFT JOIN b ON substr(trim(u.offer_id), 3, 8) = b.k
