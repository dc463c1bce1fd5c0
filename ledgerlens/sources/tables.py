"""Declared schemas of the raw inputs and readers for Parquet and CSV.

Reading with a declared schema avoids a schema-inference pass over the data
and fixes the types every analysis relies on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _I, _L, _D, _B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
_TS, _DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw listening log, in the column order of the headerless export.
AUDITIONS = _schema(
    ("usage_geo_id", _I), ("audition_id", _L), ("puid", _S), ("usage_platform_ru", _S),
    ("msk_business_dt_str", _S), ("app_version", _S), ("adult_content_flg", _B),
    ("hours", _D), ("hours_sessions_long", _D), ("kids_content_flg", _B),
    ("main_content_id", _S), ("usage_geo_id_name", _S), ("usage_country_name", _S),
    ("loaded_at", _TS),
)

CONTENT = _schema(
    ("main_content_id", _S), ("main_content_type", _S), ("main_content_name", _S),
    ("main_content_duration_hours", _D), ("published_topic_title_list", _S), ("main_author_id", _S),
)

APP_EVENTS = _schema(
    ("user_id", _S), ("country_code", _S), ("platform", _S), ("first_ts", _TS), ("first_dt", _DT),
    ("event_ts", _TS), ("event_name", _S), ("amount", _D), ("asset", _S), ("risk_level", _S),
)

AB_EVENTS = T.StructType(APP_EVENTS.fields + [T.StructField("test_group", _S, True)])

VISITS = _schema(
    ("user_id", _L), ("channel", _S), ("device", _S), ("region", _S),
    ("session_start", _TS), ("session_end", _TS),
)

PURCHASES = _schema(("user_id", _L), ("event_dt", _TS), ("revenue", _D))

AD_COSTS = _schema(("dt", _DT), ("channel", _S), ("costs", _D))

INVOICE_LINES = _schema(
    ("invoice", _S), ("stock_code", _S), ("description", _S), ("quantity", _L),
    ("invoice_date", _TS), ("price", _D), ("customer_id", _L), ("country", _S),
)

EVENTS = _schema(
    ("event_id", _L), ("ts", _TS), ("user_id", _L), ("event_type", _S), ("value", _D), ("props", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "auditions": AUDITIONS, "content": CONTENT, "app_events": APP_EVENTS,
    "ab_events": AB_EVENTS, "visits": VISITS, "purchases": PURCHASES,
    "ad_costs": AD_COSTS, "invoice_lines": INVOICE_LINES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Whole-table Parquet scan; filters and projections downstream are pushed into it."""
    return spark.read.parquet(table_path(base_dir, name))


def read_raw_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = False) -> DataFrame:
    """CSV with a declared schema (no inference pass)."""
    return spark.read.csv(path, schema=schema, header=header, mode="PERMISSIVE")


def read_csv_with_timestamps(spark: SparkSession, path: str, timestamp_cols: list[str],
                             fmt: str | None = None) -> DataFrame:
    """CSV with a header and inferred types, with the named columns parsed as
    timestamps without zone (unparseable text becomes null)."""
    df = spark.read.csv(path, header=True, inferSchema=True)
    for c in timestamp_cols:
        parsed = F.try_to_timestamp(F.col(c).cast("string"), F.lit(fmt)) if fmt else \
            F.try_to_timestamp(F.col(c).cast("string"))
        df = df.withColumn(c, parsed.cast(_TS))
    return df
