-- The three feeds as one event list.
SELECT 'usage' AS feed, file_name, line_no, a_party AS msisdn, "timestamp" AS event_text FROM usage_records
UNION ALL SELECT 'recharge', file_name, line_no, msisdn, "timestamp" FROM recharges
UNION ALL SELECT 'payment', file_name, line_no, msisdn_1, payment_timestamp FROM payments
