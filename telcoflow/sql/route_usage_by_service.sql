-- One service class per usage row by the literal prefix of its service filter.
SELECT file_name, line_no,
  CASE WHEN starts_with(service_filter, '1_') THEN 'SERVICE1'
       WHEN starts_with(service_filter, '2_') THEN 'SERVICE2'
       WHEN starts_with(service_filter, '3_') THEN 'SERVICE3'
       WHEN starts_with(service_filter, '5_') THEN 'SERVICE5'
       ELSE 'SERVICE_REJECT' END AS service
FROM usage_records
