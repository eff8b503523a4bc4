-- Country code (characters 1-3) and network code (characters 5 to the end).
SELECT file_name, line_no, substr(mcc_mnc, 1, 3) AS mcc, substr(mcc_mnc, 5) AS mnc FROM usage_records
