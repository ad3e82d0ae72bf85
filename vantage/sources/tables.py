"""Declared schemas of the stored tables and a Parquet loader.

Each table is one Parquet data set ``<root>/<name>.parquet``.  Reading with a
declared schema (instead of trusting whatever a file says) keeps column types
stable across deliveries, and projecting early lets Catalyst prune columns and
push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column lists of the stored tables, in file order.
_DDL = {
    "ticket_orders": "order_id BIGINT, user_id STRING, created_dt_msk DATE, created_ts_msk TIMESTAMP_NTZ, "
                     "event_id BIGINT, cinema_circuit STRING, age_limit INT, currency_code STRING, "
                     "device_type_canonical STRING, revenue DOUBLE, service_name STRING, tickets_count INT, "
                     "total DOUBLE, days_since_prev DOUBLE",
    "ticket_events": "event_id BIGINT, event_name STRING, event_type_description STRING, event_type_main STRING, "
                     "organizers STRING, region_name STRING, city_name STRING, city_id BIGINT, venue_id BIGINT, "
                     "venue_name STRING, venue_address STRING",
    "fx_rates": "data DATE, nominal INT, curs DOUBLE, cdx STRING",
    "test_participants": "user_id STRING, `group` STRING, ab_test STRING, device STRING",
    "shop_events": "user_id STRING, event_dt TIMESTAMP_NTZ, event_name STRING, details STRING",
    "app_sessions": "user_id STRING, session_id STRING, session_date DATE, session_start_ts TIMESTAMP_NTZ, "
                    "install_date DATE, session_number INT, registration_flag INT, page_counter INT, "
                    "region STRING, device STRING, test_group STRING",
    "delivery_log": "log_date DATE, first_date DATE, user_id STRING, event STRING, city_id INT, order_id BIGINT, "
                    "rest_id STRING, object_id STRING, revenue DOUBLE, commission DOUBLE",
    "subscribers": "user_id BIGINT, age INT, churn_date DATE, city STRING, first_name STRING, last_name STRING, "
                   "reg_date DATE, tariff STRING",
    "calls": "id STRING, user_id BIGINT, call_date DATE, duration DOUBLE",
    "internet_sessions": "id STRING, user_id BIGINT, session_date DATE, mb_used DOUBLE",
    "text_messages": "id STRING, user_id BIGINT, message_date DATE",
    "tariffs": "tariff_name STRING, minutes_included INT, mb_per_month_included INT, messages_included INT, "
               "rub_monthly_fee DECIMAL(12,2), rub_per_minute DECIMAL(12,2), rub_per_gb DECIMAL(12,2), "
               "rub_per_message DECIMAL(12,2)",
    "company_rounds": "name STRING, company_id BIGINT, company_id_incomplete BIGINT, category_code STRING, status STRING, "
                      "founded_at STRING, closed_at STRING, domain STRING, network_username STRING, country_code STRING, "
                      "investment_rounds INT, funding_rounds INT, funding_total BIGINT, milestones INT, "
                      "funding_round_id BIGINT, funded_at STRING, funding_round_type STRING, raised_amount BIGINT, "
                      "pre_money_valuation BIGINT, participants INT, is_first_round INT, is_last_round INT",
    "startup_people": "id BIGINT, first_name STRING, last_name STRING, company_id BIGINT, network_username STRING, "
                      "education_id BIGINT, institution STRING, graduated_at STRING",
    "acquisitions": "id BIGINT, acquiring_company_id BIGINT, acquired_company_id BIGINT, term_code STRING, "
                    "price_amount BIGINT, acquired_at STRING",
    "game_catalogue": "Platform STRING, Name STRING, Year_of_Release INT, Genre STRING, NA_sales DOUBLE, EU_sales STRING, "
                      "JP_sales STRING, Other_sales DOUBLE, Critic_Score INT, User_Score STRING, Rating STRING",
    "customer": "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
              "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING",
    "lineitem": "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, l_quantity DOUBLE, "
                "l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, l_returnflag STRING, "
                "l_linestatus STRING, l_shipdate TIMESTAMP_NTZ",
    "part": "p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_size INT, p_retailprice DOUBLE",
    "supplier": "s_suppkey BIGINT, s_name STRING, s_nationkey INT, s_acctbal DOUBLE",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "region": "r_regionkey INT, r_name STRING",
}

# Readers accept these DDL strings directly as schemas.
SCHEMAS: dict[str, str] = dict(_DDL)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]
