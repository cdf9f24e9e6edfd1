"""Client analytics keyed by MAC address: top clients, turnover, shared circuits and usage clusters."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.epochs import DAY_MS, HOUR_MS, to_epoch_day, utc_date
from starload.functions.messages import LEASE_CIRCUIT, LEASE_MAC, LEASE_NAME
from starload.functions.values import is_non_blank, or_empty
from starload.operators.components import connected_components
from starload.operators.groups import top_n_per_group, with_group_totals
from starload.plans.transform import lease_records, leases
from starload.session import checkpoint

EVENING_START_MS = 18 * HOUR_MS


def get_top_clients(records: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the clients with the most leases on each host, with their share of the host's leases."""
    clients = checkpoint(
        leases(records, or_empty("host").alias("host"), "mac", "ip")
        .groupBy("host", "mac")
        .agg(F.count("*").alias("leases"), F.count_distinct("ip").alias("addresses"))
    )
    host_totals = clients.groupBy("host").agg(F.sum("leases").alias("total"))
    top_clients = top_n_per_group(clients, ["host"], [F.desc("leases"), "mac"], top_n)
    share = (F.col("leases") / F.col("total")).alias("host_share")
    return top_clients.join(host_totals, "host").select(
        "host", "place", "mac", "leases", "addresses", share
    )


def compute_client_turnover(records: DataFrame) -> DataFrame:
    """Count active, new, retained, returning and last-seen clients per day."""
    # Deduplicate to one row per client and day so that even the busiest client's window partition is small.
    client_days = (
        lease_records(records)
        .select("mac", utc_date("log_timestamp").alias("log_date"))
        .distinct()
    )
    client_window = Window.partitionBy("mac").orderBy("log_date")
    is_new = F.row_number().over(client_window) == 1
    is_retained = F.datediff(
        "log_date", F.lag("log_date").over(client_window)
    ).eqNullSafe(1)
    flags = {
        "new_clients": is_new,
        "staying_clients": is_retained,
        "returning_clients": ~is_new & ~is_retained,
        "last_seen_clients": F.lead("mac").over(client_window).isNull(),
    }
    counts = [F.count_if(name).alias(name) for name in flags]
    return (
        client_days.withColumns(flags)
        .groupBy("log_date")
        .agg(F.count("*").alias("active_clients"), *counts)
    )


def group_clients_by_circuit(cleaned: DataFrame) -> DataFrame:
    """Group clients into connected components by shared circuit, labelling each group with its lowest MAC."""
    complete_leases = cleaned.where(is_non_blank(LEASE_MAC, LEASE_NAME, LEASE_CIRCUIT))
    client_circuits = checkpoint(
        complete_leases.select(LEASE_MAC, LEASE_CIRCUIT).toDF("mac", "line").distinct()
    )
    # Linking each client to its circuit's lowest MAC gives the same components as linking all pairs.
    edges = checkpoint(
        with_group_totals(
            client_circuits, ["line"], {"anchor": F.min("mac")}, spread_by=["mac"]
        )
    )
    components = connected_components(edges, "mac", "anchor").withColumnRenamed(
        "node", "mac"
    )

    anchored_circuit_count = F.count_if(F.col("mac") == F.col("anchor")).alias("lines")
    clients = (
        edges.groupBy("mac").agg(anchored_circuit_count).join(components, "mac", "left")
    )
    clients = checkpoint(clients.withColumn("group_mac", F.coalesce("root", "mac")))
    aggs = {"group_clients": F.count("*"), "group_lines": F.sum("lines")}
    return with_group_totals(clients, ["group_mac"], aggs, spread_by=["mac"]).select(
        "mac", "group_mac", *aggs
    )


def build_lease_features(records: DataFrame) -> DataFrame:
    """Compute each client's lease count, number of active days and share of evening leases."""
    is_evening = F.pmod("log_timestamp", F.lit(DAY_MS)) >= EVENING_START_MS
    lease_df = leases(
        records,
        "mac",
        to_epoch_day("log_timestamp").alias("day"),
        is_evening.alias("in_evening"),
    )
    return lease_df.groupBy("mac").agg(
        F.count("*").alias("leases"),
        F.count_distinct("day").alias("active_days"),
        (F.count_if("in_evening") / F.count("*")).alias("evening_share"),
    )


def cluster_by_habits(
    features_df: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Add ``cluster_no`` by running k-means on the standardised features, with the lease count log-scaled."""
    features_df = checkpoint(features_df)
    features = [F.log("leases"), F.col("active_days"), F.col("evening_share")]
    stats = [
        F.struct(
            F.mean(f).alias("mean"), F.stddev_pop(f).alias("std"), F.min(f) < F.max(f)
        )
        for f in features
    ]
    scaled = [
        (feature - mean) / std if has_variance else F.lit(0.0)
        for feature, (mean, std, has_variance) in zip(
            features, features_df.agg(*stats).first()
        )
    ]
    vector = array_to_vector(F.array(*scaled))

    # Many clients have identical features, so fit them as a single weighted point.
    points = checkpoint(
        features_df.groupBy("leases", "active_days", "evening_share").count()
    )
    # Spark's k-means fails on a single point, where there is nothing to cluster anyway.
    if len(points.take(2)) < 2:
        return features_df.withColumn("cluster_no", F.lit(0))
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=100,
        weightCol="count",
        predictionCol="cluster_no",
    )
    model = kmeans.fit(points.withColumn("features", vector))
    return model.transform(features_df.withColumn("features", vector)).drop("features")
