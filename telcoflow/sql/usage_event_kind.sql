-- Data-event flag and literal service prefix of each usage row.
SELECT file_name, line_no,
  coalesce(contains(service_filter, 'GPRS'), false) AS is_data,
  CASE WHEN substr(service_filter, 1, 2) IN ('1_', '2_', '3_', '5_') THEN substr(service_filter, 1, 2) END AS prefix
FROM usage_records
