"""Dimensions that supplement the five in the log star schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.epochs import utc_date
from starload.functions.values import is_non_blank, or_empty
from starload.operators.columns import (
    distinct_values,
    create_single_row_df,
    stack,
    union_all,
)
from starload.operators.ordered import collapse_runs
from starload.plans.transform import lease_records
from starload.session import checkpoint, run_concurrently
from starload.warehouse.catalog import Warehouse
from starload.warehouse.dimensions import DimensionTable
from starload.warehouse.model import DEFAULT_KEY, Dimension, Lookup

# RFC 5424 syslog severity names, indexed by level (0 to 7).
LEVEL_NAMES = [
    "emergency",
    "alert",
    "critical",
    "error",
    "warning",
    "notice",
    "info",
    "debug",
]


def date_key(epoch_ms: Column | str) -> Column:
    """Return the yyyymmdd date dimension key, or the default key for years outside 1970 to 9999."""
    date = utc_date(epoch_ms)
    return F.when(
        F.year(date) >= 1970, F.year(date) * 10_000 + F.month(date) * 100 + F.day(date)
    ).otherwise(DEFAULT_KEY)


def priority_key(
    facility_col: str = "facility", level_col: str = "log_level"
) -> Column:
    """Return the syslog priority as the dimension key, or the default key for an invalid facility or level."""
    in_range = F.col(facility_col).between(0, 23) & F.col(level_col).between(0, 7)
    return F.when(in_range, F.col(facility_col) * 8 + F.col(level_col)).otherwise(
        DEFAULT_KEY
    )


def build_date_dimension(df: DataFrame) -> DataFrame:
    """Build a dimension of the dates on which records were sent or logged, with a row count for each role."""
    references_df = stack(
        df,
        [
            {
                "date_id": date_key("create_time"),
                "created_facts": F.lit(1),
                "logged_facts": F.lit(0),
            },
            {
                "date_id": date_key("log_timestamp"),
                "created_facts": F.lit(0),
                "logged_facts": F.lit(1),
            },
        ],
    )
    key = F.when(F.col("date_id") != DEFAULT_KEY, F.col("date_id"))
    date = F.make_date(
        F.floor(key / 10_000).cast("int"),
        (F.floor(key / 100) % 100).cast("int"),
        key % 100,
    )
    return _sum_by_key_with_default(references_df, "date_id").select(
        "date_id",
        date.alias("calendar_date"),
        F.weekofyear(date).alias("iso_week"),
        (F.weekday(date) + 1).alias("weekday"),
        "created_facts",
        "logged_facts",
    )


def build_priority_dimension(df: DataFrame) -> DataFrame:
    """Build a dimension of the observed facility and level pairs, with level names and row counts."""
    references_df = df.select(
        priority_key().alias("priority_id"), F.lit(1).alias("fact_rows")
    )
    key = F.when(F.col("priority_id") != DEFAULT_KEY, F.col("priority_id"))
    return _sum_by_key_with_default(references_df, "priority_id").select(
        "priority_id",
        F.shiftright(key, 3).alias("facility"),
        (key % 8).alias("log_level"),
        or_empty(F.get(F.lit(LEVEL_NAMES), key % 8)).alias("level_name"),
        "fact_rows",
    )


def build_sparse_dimensions(
    warehouse: Warehouse, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build a ``dw.dim_<column>`` dimension for each string column in ``columns`` that has a non-blank value.

    Returns the members of all these dimensions with their fact row counts. Subsequent calls
    add new members and preserve existing keys.
    """
    # Aggregate before unpivoting multiplies the rows: most are null in all columns and collapse into one group.
    combinations_df = df.groupBy(*columns).count()
    projections = [
        {"column_name": F.lit(name), "member_value": or_empty(name)} for name in columns
    ]
    counts_df = checkpoint(
        stack(combinations_df, projections, keep=["count"])
        .groupBy("column_name", "member_value")
        .agg(F.sum("count").alias("fact_rows"))
    )

    def build_dimension(name: str) -> DataFrame:
        dimension = Dimension(
            name, "member_id", {"member_value": "string"}, default=("",)
        )
        table = DimensionTable(warehouse, dimension).create()
        table.add_members(
            counts_df.where(F.col("column_name") == name),
            [Lookup("id", dimension, ["member_value"])],
        )
        return table.members().withColumn("column_name", F.lit(name))

    populated_cols = distinct_values(
        counts_df.where(is_non_blank("member_value")), "column_name"
    )
    empty_df = warehouse.spark.createDataFrame(
        [], "column_name string, member_id bigint, member_value string"
    ).limit(0)
    members_df = union_all(
        [empty_df, *run_concurrently(warehouse.spark, build_dimension, populated_cols)]
    )
    member_counts_df = members_df.join(
        counts_df, ["column_name", "member_value"], "left"
    ).fillna(0, ["fact_rows"])
    return member_counts_df.select(
        "column_name", "member_id", "member_value", "fact_rows"
    )


def build_client_history(df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 lease dimension that tracks changes to each client's name and DHCP option 82."""
    leases_df = lease_records(df).where(is_non_blank("client_name", "opt82"))
    states_df = leases_df.groupBy("mac", "log_timestamp").agg(
        F.max(F.struct("client_name", "opt82")).alias("state")
    )
    return collapse_runs(states_df, ["mac"], "log_timestamp", ["state"]).select(
        "mac",
        F.col("run_no").alias("version_no"),
        "state.*",
        F.col("first_at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
        F.col("next_at").isNull().alias("is_current"),
    )


def _sum_by_key_with_default(df: DataFrame, key: str) -> DataFrame:
    """Sum the non-key columns by key, including the default member even if it is unreferenced."""
    count_cols = [name for name in df.columns if name != key]
    default_df = create_single_row_df(
        df.sparkSession,
        F.lit(DEFAULT_KEY).alias(key),
        *[F.lit(0).alias(name) for name in count_cols],
    )
    return (
        df.unionByName(default_df)
        .groupBy(key)
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )
