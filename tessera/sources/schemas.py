"""Declared schemas of the raw tables.

Jobs never infer types: a declared schema keeps the scan's ``ReadSchema`` narrow, makes a
drifted file fail loudly, and documents each input in one place.
"""

from __future__ import annotations

from pyspark.sql.types import StructType


def _schema(ddl: str) -> str:
    return ddl


#: Declared schema of each raw table, as DDL text (``spark.read.schema`` accepts it directly).
SCHEMAS: dict[str, str] = {
    # Mobile billing.
    "users": _schema("user_id bigint, age bigint, churn_date date, city string, first_name string, "
                     "last_name string, reg_date date, tariff string"),
    "tariffs": _schema("tariff_name string, messages_included bigint, mb_per_month_included bigint, "
                       "minutes_included bigint, rub_monthly_fee bigint, rub_per_gb bigint, "
                       "rub_per_message bigint, rub_per_minute bigint"),
    "calls": _schema("id string, call_date date, duration double, user_id bigint"),
    "messages": _schema("id string, message_date date, user_id bigint"),
    "internet": _schema("row_index bigint, id string, mb_used double, session_date date, user_id bigint"),
    # Borrower survey.
    "borrowers": _schema("children bigint, days_employed double, dob_years bigint, education string, "
                         "education_id bigint, family_status string, family_status_id bigint, "
                         "gender string, income_type string, debt bigint, total_income double, "
                         "purpose string"),
    # Video game releases.
    "games": _schema("Name string, Platform string, Year_of_Release double, Genre string, "
                     "NA_sales double, EU_sales double, JP_sales double, Other_sales double, "
                     "Critic_Score double, User_Score string, Rating string"),
    # Apartment listings.
    "listings": _schema("total_images bigint, last_price double, total_area double, "
                        "first_day_exposition string, rooms bigint, ceiling_height double, "
                        "floors_total double, living_area double, floor bigint, is_apartment boolean, "
                        "studio boolean, open_plan boolean, kitchen_area double, balcony double, "
                        "locality_name string, airports_nearest double, cityCenters_nearest double, "
                        "parks_around3000 double, parks_nearest double, ponds_around3000 double, "
                        "ponds_nearest double, days_exposition double"),
    # A/B experiments.
    "ab_orders": _schema("transactionId bigint, visitorId bigint, date date, revenue double, "
                         "`group` string, test_id bigint"),
    "ab_visitors": _schema("date date, `group` string, visitors bigint, test_id bigint"),
    # Food delivery message log.
    "delivery_events": _schema("object_id bigint, object_type string, sent_ts timestamp_ntz, "
                               "payload string, received_ts timestamp_ntz"),
    "fx_rates": _schema("rate_date date, currency string, rub_rate double"),
    # App marketing and the map directory.
    "app_log": _schema("record_id bigint, record_type string, event_ts timestamp_ntz, user_id bigint, region string, "
                       "device string, channel string, session_end timestamp_ntz, amount double, campaign_id bigint"),
    "places": _schema("place_id bigint, kind string, name string, lat double, lon double, category string, area string, "
                      "bill_from bigint, bill_to bigint, rating double, seats bigint, is_chain boolean"),
    # Social network and restaurant promotions.
    "social_actions": _schema("action_id bigint, user_id bigint, action_type string, action_ts timestamp_ntz, "
                              "community_id bigint, lat double, lon double"),
    "promo_messages": _schema("message_id bigint, message_type string, restaurant_id bigint, received_ts timestamp_ntz, "
                              "campaign_id bigint, content string, starts_ts timestamp_ntz, ends_ts timestamp_ntz, "
                              "client_id bigint"),
    # Shared order/product tables.
    "events": _schema("event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
                      "value double, props string"),
    "part": _schema("p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, "
                    "p_retailprice double"),
    "orders": _schema("o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
                      "o_orderdate timestamp_ntz, o_orderpriority string"),
    "lineitem": _schema("l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
                        "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
                        "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"),
    "customer": _schema("c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, "
                        "c_mktsegment string"),
    "nation": _schema("n_nationkey int, n_name string, n_regionkey int"),
}


def schema_of(name: str) -> StructType:
    """The declared schema of a raw table as a ``StructType`` (needs an active session)."""
    return StructType.fromDDL(SCHEMAS[name])
