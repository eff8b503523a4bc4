"""Column layouts of the feeds, dimensions and published tables.

Feeds bind by position, so the order of each list is part of the format.
Every feed column is text: identifiers keep leading zeros and blanks differ
from missing values.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _cols(text: str) -> list[str]:
    return text.split()


# Usage (rated call and data event) feed, 87 fields in file order.
USAGE_FEED = _cols("""
timestamp a_party locationnumbertypea locationnumbera b_party locationnumbertypeb locationnumberb
nrofreroutings imsi nrofnetworkreroutings redirectingpartyid precallduration callduration chargingid
roamingflag vlr_number cell_id negotiatedqos requestedqos subscribedqos dialled_apn eventtype providerid
currency subscriber_status forwarding_flag first_call_flag camel_roaming time_zone account_balance
account_delta account_number account_owner event_source guiding_resource_type rounded_duration total_volume
rounded_total_volume event_start_period charge_including_free_allowance discount_amount free_total_volume
free_duration call_direction charge_code_description special_number_ind bonus_information internal_cause
basic_cause time_band call_type bonus_consumed vas_code service_filter national_calling_zone
national_called_zone international_calling_zone international_called_zone credit_indicator event_id
access_code country_name cp_name content_id rating_group bft_indicator unapplied_amount partition_id
rateddatetime area cost_band rating_offer_id settlement_indicator tap_code mcc_mnc rating_pricing_item_id
file_identifier record_number future_string1 future_string2 future_string3 allowance_consumed_revenue
ifrs_ind_for_allowance_revenue ifrs_ind_for_vas_event itemized_bill_fee consumed_monetary_allowance
partial_charge_ind
""")

# Recharge (top-up) feed, 29 fields in file order; the spare fields really run 2, 3, 1.
RECHARGE_FEED = _cols("""
timestamp msisdn account recharge_channel expiration_date serial_number deltabalance balance_amount
credit_indicator recharge_method recharge_id bonus_information providerid sourceip userid resultcode
bank_code a_number_location balance_before adjustment_reason caseid crmuserid old_expiration_date split_code
recharge_amount future_string_2 future_string_3 future_string_1 indicator_4g
""")

# Payment (plan purchase) feed, 21 fields in file order.
PAYMENT_FEED = _cols("""
payment_timestamp msisdn_1 bss_order_id plan_id plan_name topping_id topping_name plan_price payment_channel
cell_id indicator_4g future_string_1 future_string_2 future_string_3 future_string_4 future_string_5
future_string_6 future_string_7 future_string_8 future_string_9 future_string_10
""")

SUBSCRIBERS = _cols("""
trx_date subs_id msisdn account_id status pre_post_flag activation_date deactivation_date los price_plan_id
prefix area_hlr region_hlr city_hlr cust_type_desc cust_subtype_desc customer_sub_segment load_ts load_user
job_id migration_date
""")

# Location history (month to date); the monthly table has mm_date in place of trx_date.
LOCATION_HISTORY = _cols("""
trx_date subs_id lacci_id msisdn cust_type_desc cust_subtype_desc area_sales region_sales branch subbranch
cluster_sales provinsi kabupaten kecamatan kelurahan node_type trx dur load_ts load_user event_date job_id
lacci_area_name lacci_region_network lacci_cluster_sales lacci_lac lacci_ci lacci_node lacci_region_sales
lacci_branch lacci_subbranch lacci_provinsi lacci_kabupaten lacci_kecamatan lacci_kelurahan
""")

CELLS = _cols("""
lac ci cell_name vendor site_id ne_id site_name msc_name node longitude latitude region_network provinsi
kabupaten kecamatan kelurahan region_sales branch subbranch address cluster_sales mitra_ad cgi_pre cgi_post
ocs_cluster ocs_zone area_sales eci lacci_id file_date file_id load_ts load_user event_date
""")

PRODUCTS = _cols("""
trx_date rkey mapping_key_type service_type l1_name l2_name l3_name l4_name price updated_date product_name
plan_type plan_service quota_value quota_unit validity_value validity_unit vascode_type file_id load_ts
load_user event_date product_category future_string_1 future_string_2 future_string_3
""")

BONUS_CATALOGUE = _cols("product_name price l1 l2 l3 l4 note source")

# The twelve geography attributes a resolved location carries.
GEO12 = _cols("""
lac ci node_type area_sales region_sales branch subbranch cluster_sales provinsi kabupaten kecamatan kelurahan
""")

PROD4 = ["l4_name", "l3_name", "l2_name", "l1_name"]

# Usage hand-off between the enrich and finalise stages, 131 columns.
USAGE_ENRICHED = _cols("""
timestamp_r trx_date trx_hour a_party account_owner msisdn subs_id cust_type_desc cust_subtype_desc
location_number_type_a location_number_a b_party location_number_type_b location_number_b
number_of_reroutings imsi number_of_network_reroutings redirecting_party_id pre_call_duration call_duration
charging_id roaming_flag vlr_num cell_id lacci_id lacci_closing_flag lac ci node_type area_sales
region_sales branch subbranch cluster_sales provinsi kabupaten kecamatan kelurahan negotiated_qos
requested_qos subscribed_qos dialled_apn eventtype providerid currency subscriber_status forwarding_flag
first_call_flag camel_roaming time_zone account_balance account_number event_source guiding_resource_type
rounded_duration total_volume rounded_total_volume event_start_period cifa account_delta bonus_consumed
credit_indicator rev discount_amount free_total_volume free_duration call_direction charge_code_description
special_number_ind bonus_information internal_cause basic_cause time_band call_type vas_code service_filter
national_calling_zone national_called_zone international_calling_zone international_called_zone event_id
access_code country_name cp_name content_id rating_group bft_indicator unapplied_amount partition_id
rated_date_time area cost_band l4_name l3_name l2_name l1_name rating_offer_id settlement_indicator tap_code
mcc_mnc rating_pricing_item_id file_identifier record_number future_string1 future_string2 future_string3
allowance_consumed_revenue ifrs_ind_for_allowance_revenue ifrs_ind_for_vas_event itemized_bill_fee
consumed_monetary_allowance partial_charge_ind brand offer_id file_id load_ts load_user sitename
pre_post_flag mcc mnc network_activity_id event_date productline_bonus_l4 filename rec_id retry_count
retry_ts status_data status trx_lacci
""")
USAGE_PUBLISHED = USAGE_ENRICHED[:128]
USAGE_DUPLICATES = USAGE_ENRICHED[:130] + ["rangking"]

USAGE_SUMMARY = _cols("periode filename job_id group_process status_data status qty rev filetype")

# Recharge hand-off, 60 columns; the duplicate tables share it.
RECHARGE_ENRICHED = _cols("""
timestamp_r trx_hour trx_date msisdn subs_id cust_type_desc cust_subtype_desc account recharge_channel
expiration_date serial_number deltabalance balance_amount credit_indicator recharge_method recharge_id
bonus_information providerid sourceip userid resultcode bank_code a_number_location lacci_id
lacci_closing_flag lac ci node_type area_sales region_sales branch subbranch cluster_sales provinsi
kabupaten kecamatan kelurahan indicator_4g balance_before adjustment_reason caseid crmuserid
old_expiration_date split_code recharge_amount future_string_1 future_string_2 future_string_3 brand load_ts
load_user sitename event_date filename rec_id retry_count status_data status trx_lacci flag_status
""")
RECHARGE_PUBLISHED = RECHARGE_ENRICHED[:56] + ["retry_ts"]

RECHARGE_SUMMARY = _cols("period filename job_id group_process status_data qty rev filetype status")

# Transfer-fee mart, 38 columns: 34 grouping columns and the measures trx, rev, dur, vol.
FEE_MART = _cols("""
trx_date msisdn subs_id lacci_id node_type area_sales region_sales branch subbranch cluster_sales provinsi
kabupaten kecamatan kelurahan indicator_4g lacci_closing_flag mm_closing_flag l1_name l2_name l3_name
l4_name offer_id offer_name brand cust_type_desc cust_subtype_desc service_filter payment_channel trx rev
dur vol source_name load_ts source job_id event_date load_date
""")
FEE_MEASURES = ["trx", "rev", "dur", "vol"]

# Payment hand-off, 34 columns.
PAYMENT_ENRICHED = _cols("""
payment_timestamp trx_date trx_hour msisdn bss_order_id plan_id plan_name topping_id topping_name plan_price
offer_id payment_channel cell_id indicator_4g future_string_1 future_string_2 future_string_3 brand
site_name pre_post_flag event_date bundling_id future_string_5 future_string_6 future_string_7
future_string_8 future_string_9 future_string_10 filename trx_lacci retry_count subs_id cust_type_desc
cust_subtype_desc
""")

# Payment reject table, 57 columns; the good table is its first 52.
PAYMENT_REJECT = _cols("""
payment_timestamp trx_date trx_hour msisdn subs_id cust_type_desc cust_subtype_desc bss_order_id plan_id
plan_name topping_id topping_name plan_price offer_id l4_name l3_name l2_name l1_name payment_channel
cell_id lacci_id lacci_closing_flag lac ci node_type area_sales region_sales branch subbranch cluster_sales
provinsi kabupaten kecamatan kelurahan indicator_4g future_string_1 future_string_2 future_string_3 brand
site_name file_id load_ts load_user pre_post_flag event_date bundling_id future_string_5 future_string_6
future_string_7 future_string_8 future_string_9 future_string_10 filename trx_lacci lacci_id_flag
retry_count status_reject
""")
PAYMENT_GOOD = PAYMENT_REJECT[:52]

# Typed columns of the hand-off tables; every other column is text.
USAGE_TYPES = {
    "timestamp_r": T.TimestampNTZType(),
    "trx_date": T.DateType(),
    "trx_hour": T.IntegerType(),
    "rev": T.DecimalType(20, 4),
    "unapplied_amount": T.DecimalType(20, 4),
    "rec_id": T.LongType(),
    "line_no": T.LongType(),
    "rangking": T.LongType(),
}
RECHARGE_TYPES = {
    "timestamp_r": T.TimestampNTZType(),
    "trx_date": T.DateType(),
    "event_date": T.DateType(),
    "trx_hour": T.IntegerType(),
    "rec_id": T.LongType(),
    "line_no": T.LongType(),
}

MONEY = T.DecimalType(20, 4)


def string_schema(columns: list[str], extra: dict[str, T.DataType] | None = None) -> T.StructType:
    """A schema of text columns, with the given columns typed otherwise."""
    extra = extra or {}
    return T.StructType([T.StructField(c, extra.get(c, T.StringType()), True) for c in columns])


def feed_schema(columns: list[str]) -> T.StructType:
    """Schema of a feed table as stored in Parquet: the fields, then source file and line."""
    return string_schema(columns + ["file_name", "line_no"], {"line_no": T.LongType()})
