"""Lease aggregations by network prefix and by subnet of the address plan."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.addresses import ip_to_int, is_valid
from starload.functions.epochs import HOUR_MS, floor_div, utc_date
from starload.operators.columns import distinct_values, create_single_row_df, union_all
from starload.operators.ordered import join_as_of
from starload.plans.transform import lease_records, leases, release_records
from starload.session import checkpoint

PREFIX_BYTES = ["byte1", "byte2", "byte3"]


def roll_up_by_prefix(records: DataFrame) -> DataFrame:
    """Compute exact lease, address and client counts per /24, /16 and /8 network, plus a grand total."""
    ip_int = F.col("number")
    ip_mac_counts = (
        leases(records, "ip", "mac")
        .groupBy(ip_to_int("ip").alias("number"), "mac")
        .count()
    )
    octets = {
        name: (F.shiftright(ip_int, 24 - 8 * i) % 256).cast("int")
        for i, name in enumerate(PREFIX_BYTES)
    }
    metrics = ["leases", "addresses", "clients"]
    rollup = (
        ip_mac_counts.withColumns(octets)
        .rollup(*PREFIX_BYTES)
        .agg(
            (24 - 8 * F.bit_count(F.grouping_id())).alias("prefix_len"),
            F.sum("count").alias("leases"),
            F.count_distinct("number").alias("addresses"),
            F.count_distinct("mac").alias("clients"),
        )
    )
    # A rollup of empty input has no grand total row, so add a row of zeros to guarantee one.
    zero_row = create_single_row_df(
        records.sparkSession,
        *[F.lit(0).alias(name) for name in ["prefix_len", *metrics]]
    )
    with_total = rollup.unionByName(zero_row, allowMissingColumns=True).groupBy(
        "prefix_len", *PREFIX_BYTES
    )
    return with_total.agg(*[F.sum(name).alias(name) for name in metrics])


def compute_subnet_usage(records: DataFrame, subnets: DataFrame) -> DataFrame:
    """Count daily leases per subnet by longest prefix match. Unmatched leases get a null subnet.

    Uses an equi-join instead of a range join: each address is truncated to every prefix length
    in the address plan (at most 33) and joined on the resulting prefixes.
    """
    valid_subnets = subnets.where(
        is_valid("network") & F.col("prefix_len").between(0, 32)
    )
    subnet_lookup = valid_subnets.groupBy(
        "prefix_len", _network_prefix(ip_to_int("network")).alias("prefix")
    ).agg(
        F.min(F.struct(-F.col("prefix_len"), "subnet_id", "site", "prefix_len")).alias(
            "subnet"
        )
    )
    prefix_lengths = F.lit(distinct_values(valid_subnets, "prefix_len") or [0])

    daily_leases = leases(records, "ip", "log_timestamp").groupBy(
        ip_to_int("ip").alias("number"), utc_date("log_timestamp").alias("log_date")
    )
    assigned = (
        daily_leases.count()
        .withColumn("prefix_len", F.explode(prefix_lengths))
        .withColumn("prefix", _network_prefix(F.col("number")))
        .join(subnet_lookup, ["prefix_len", "prefix"], "left")
        .groupBy("number", "log_date", "count")
        .agg(F.min("subnet").alias("subnet"))
    )
    usage = assigned.groupBy("subnet", "log_date").agg(
        F.sum("count").alias("leases"), F.count("*").alias("addresses")
    )
    utilisation = F.col("addresses") / F.pow(2.0, 32 - F.col("subnet.prefix_len"))
    return usage.select(
        "subnet.subnet_id",
        "log_date",
        "subnet.site",
        "leases",
        "addresses",
        utilisation.alias("utilisation"),
    )


def snapshot_addresses_in_use(records: DataFrame, lease_hours: int = 24) -> DataFrame:
    """Count the addresses in use per /24 ``network`` at the start of each hour (``snapshot_at``).

    An address is in use if its latest lease is less than ``lease_hours`` old and that client has not
    released it since. Ties between simultaneous leases go to the highest MAC. Hours in which a network
    has no addresses in use are omitted.
    """
    grants, releases = (
        df.select(ip_to_int("ip").alias("number"), "log_timestamp", "mac")
        for df in (
            lease_records(records),
            release_records(records).where(is_valid("ip")),
        )
    )
    grants = checkpoint(grants)
    valid_releases = join_as_of(
        releases, grants, ["number"], "log_timestamp", "held"
    ).where(F.col("mac") == F.col("held.mac"))
    changes = [
        grants.withColumn("is_lease", F.lit(True)),
        valid_releases.withColumn("is_lease", F.lit(False)),
    ]
    timestamp = F.col("log_timestamp")
    next_snapshot = floor_div(timestamp, HOUR_MS) + (timestamp % HOUR_MS != 0).cast(
        "bigint"
    )
    # Only the last change before a snapshot matters, so even a hot address has at most one row per hour.
    states = union_all(changes).groupBy("number", next_snapshot.alias("hour"))
    states = states.agg(
        (F.max(F.when(F.col("is_lease"), timestamp)) == F.max(timestamp)).alias(
            "is_leased"
        )
    )
    end_hour = F.least(
        F.lead("hour").over(Window.partitionBy("number").orderBy("hour")),
        F.col("hour") + lease_hours,
    )
    intervals = states.withColumn("until", end_hour).where("is_leased")
    counts = intervals.groupBy(
        F.shiftright("number", 8).alias("prefix"), "hour", "until"
    ).count()
    hourly = counts.withColumn(
        "hour", F.explode(F.sequence("hour", F.col("until") - 1))
    ).groupBy("prefix", "hour")
    network = F.format_string(
        "%d.%d.%d.0", *[F.shiftright("prefix", bits) % 256 for bits in (16, 8, 0)]
    )
    return hourly.agg(F.sum("count").alias("addresses")).select(
        network.alias("network"),
        F.try_multiply("hour", F.lit(HOUR_MS)).alias("snapshot_at"),
        "addresses",
    )


def _network_prefix(ip_int: Column) -> Column:
    return F.call_function("shiftright", ip_int, 32 - F.col("prefix_len"))
