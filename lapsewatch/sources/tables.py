"""Parquet input tables. Explicit schemas avoid scanning file footers for schema inference."""

from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = (
    "msg_id bigint, shipper_id bigint, post_day date, dt date, posted_at timestamp_ntz, "
    "from_city string, to_city string, cargo_type string, weight_kg int, freight_cents bigint, "
    "remark string"
)

# Only the columns the library uses; the files may contain more.
TABLE_SCHEMAS = {
    "cargo_lines": "dt string, line string",
    "user_lines": "line string",
    "hist_profile_lines": "line string",
    "new_profile_lines": "line string",
    "cargo_msgs": MESSAGE_SCHEMA,
    "user_info": (
        "user_id bigint, user_type string, province string, city_code string, verified boolean, "
        "phone_key string, device_key string, registered_at timestamp_ntz, "
        "updated_at timestamp_ntz, signup_channel string"
    ),
    "lost_users": "user_id bigint, lost_on date",
    "outreach_log": (
        "shipper_id bigint, outreach_day date, dt date, channel string, held_out boolean"
    ),
    "customer": "c_custkey bigint, c_mktsegment string",
    "orders": "o_custkey bigint, o_orderdate timestamp_ntz",
    "events": "user_id bigint, event_type string, ts timestamp_ntz",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
