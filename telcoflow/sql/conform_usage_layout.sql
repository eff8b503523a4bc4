-- Raw usage columns copied and renamed into the enriched layout.
SELECT file_name, line_no, a_party AS msisdn, a_party, event_source AS account_owner, vlr_number AS vlr_num,
  rateddatetime AS rated_date_time, locationnumbera AS location_number_a, locationnumberb AS location_number_b
FROM usage_records
