-- Product labels after the ordered clean-up rules.
WITH s AS (
  SELECT rkey, updated_date,
    CASE l1_name WHEN 'UNKNOWN' THEN 'others' WHEN 'Digital Service' THEN 'Digital ServiceS' ELSE l1_name END AS l1_name,
    CASE l2_name WHEN 'UNKNOWN' THEN 'others' WHEN 'Other VAS Services' THEN 'Other VAS Service' WHEN 'SMS Non P to P' THEN 'SMS Non P2P' ELSE l2_name END AS l2_name,
    CASE WHEN l3_name = 'Local' AND l2_name IN ('Voice P2P', 'Internal MO Call') THEN 'Local (On-Net)' ELSE l3_name END AS l3_name,
    l4_name
  FROM products)
SELECT rkey, updated_date, l1_name, l2_name, l3_name,
  CASE WHEN l1_name = 'UNKNOWN' OR l2_name = 'Others' THEN 'Others' ELSE l4_name END AS l4_name
FROM s
