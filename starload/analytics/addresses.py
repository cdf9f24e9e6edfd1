"""IP address assignment history: holding periods, conflicts and failed login attribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions import messages
from starload.functions.epochs import MINUTE_MS, floor_div
from starload.operators.columns import stack
from starload.operators.groups import with_group_totals
from starload.operators.ordered import join_as_of, collapse_runs
from starload.operators.positions import POSITION
from starload.plans.transform import events, lease_records, leases
from starload.session import checkpoint

CONFLICT_WINDOW_MS = 10 * MINUTE_MS

# Skewed addresses are salted into blocks so that a task compares each client with about this many others.
_CLIENTS_PER_BLOCK = 200


def compute_holding_periods(records: DataFrame) -> DataFrame:
    """Collapse consecutive leases of an address to one client into periods, each ending when the next begins."""
    return collapse_runs(
        leases(records, "ip", "mac", "log_timestamp"), ["ip"], "log_timestamp", ["mac"]
    ).select(
        "ip",
        F.col("run_no").alias("period_no"),
        "mac",
        F.col("first_at").alias("held_from"),
        F.col("next_at").alias("held_to"),
        F.col("last_at").alias("last_lease_at"),
        F.col("rows").alias("leases"),
    )


def failed_login_sources(records: DataFrame) -> DataFrame:
    """Join each failed login to the latest lease of its source address as of the login time."""
    source_ip = messages.extract_or_null(messages.SOURCE_PATTERN).alias("ip")
    logins = events(
        records.where(messages.is_kind("LOGIN_FAILED")), "log_timestamp", source_ip
    )
    lease_df = lease_records(records).select("ip", "log_timestamp", "mac", "opt82")
    return join_as_of(logins, lease_df, ["ip"], "log_timestamp", "lease").select(
        *POSITION,
        "log_timestamp",
        F.col("ip").alias("source_ip"),
        "lease.mac",
        "lease.opt82",
        F.col("lease.log_timestamp").alias("leased_at"),
    )


def find_address_conflicts(
    records: DataFrame, window_ms: int = CONFLICT_WINDOW_MS
) -> DataFrame:
    """Find pairs of clients that leased the same address at most ``window_ms`` apart.

    Lease pairs are counted without being materialized. Leases are bucketed into time slots of
    ``window_ms``, with one row per address, client and slot. Two rows can only conflict in the
    same or adjacent slots, and a single merge of their timestamps yields all the statistics.
    """
    lease_counts = (
        leases(records, "ip", "mac", "log_timestamp")
        .groupBy("ip", "mac", "log_timestamp")
        .count()
    )
    lease_time = F.struct(
        F.pmod("log_timestamp", F.lit(window_ms)).alias("at"),
        F.col("count").alias("leases"),
    )
    client_slots = checkpoint(
        lease_counts.groupBy(
            "ip", "mac", floor_div("log_timestamp", window_ms).alias("slot")
        ).agg(
            F.sort_array(F.collect_list(lease_time)).alias("moments"),
            F.sum("count").alias("leases"),
        )
    )
    # Emit each row for its own slot and, flagged with "follows", for the previous slot.
    own_slot = {"slot": "slot", "follows": F.lit(False)}
    prev_slot = {"slot": F.col("slot") - 1, "follows": F.lit(True)}
    candidates = stack(
        client_slots, [own_slot, prev_slot], keep=["ip", "mac", "moments", "leases"]
    )
    aggs = {
        "present": F.count("*"),
        "contested": (F.min("mac") != F.max("mac")) & ~F.min("follows"),
    }
    candidates = checkpoint(
        with_group_totals(candidates, ["ip", "slot"], aggs, spread_by=["mac"]).where(
            "contested"
        )
    )

    num_blocks = F.ceil(F.col("present") / _CLIENTS_PER_BLOCK)
    client_slot = F.struct("mac", "follows", "moments", "leases")
    left = candidates.where(~F.col("follows")).select(
        "ip",
        "slot",
        F.pmod(F.xxhash64("mac"), num_blocks).alias("block"),
        client_slot.alias("a"),
    )
    right = candidates.select(
        "ip",
        "slot",
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
        client_slot.alias("b"),
    )
    a, b = F.col("a"), F.col("b")
    in_window = (a["mac"] != b["mac"]) & (_first_lease_time(b) <= _last_lease_time(a))
    is_conflict = F.when(b["follows"], in_window).otherwise(a["mac"] < b["mac"])
    pairs = left.join(right, ["ip", "slot", "block"]).where(is_conflict)

    stats = F.when(b["follows"], _conflicts_across_slots(a, b, window_ms)).otherwise(
        _conflicts_within_slot(a, b)
    )
    return (
        pairs.withColumn("figures", stats)
        .groupBy(
            "ip",
            F.least("a.mac", "b.mac").alias("mac_a"),
            F.greatest("a.mac", "b.mac").alias("mac_b"),
        )
        .agg(
            F.sum("figures.pairs").alias("lease_pairs"),
            F.min(F.col("slot") * window_ms + F.col("figures.first")).alias("first_at"),
            F.min("figures.gap").alias("min_gap_ms"),
        )
    )


def _first_lease_time(client_slot: Column) -> Column:
    return F.element_at(client_slot["moments"], 1)["at"]


def _last_lease_time(client_slot: Column) -> Column:
    return F.element_at(client_slot["moments"], -1)["at"]


def _merge_lease_times(a: Column, b: Column) -> Column:
    """Merge both clients' lease times, sorted by offset within the slot; ``b`` sorts first on ties."""

    def tag_side(client_slot: Column, is_a: bool) -> Column:
        return F.transform(
            client_slot["moments"],
            lambda x: F.struct(x["at"], F.lit(is_a).alias("is_a"), x["leases"]),
        )

    combined = F.concat(tag_side(a, True), tag_side(b, False))
    return F.sort_array(
        combined.cast("array<struct<at long, is_a boolean, leases long>>")
    )


def _conflict_stats(
    pair_count: Column, first_offset: Column, min_gap: Column
) -> Column:
    return F.struct(
        pair_count.alias("pairs"), first_offset.alias("first"), min_gap.alias("gap")
    )


def _conflicts_within_slot(a: Column, b: Column) -> Column:
    """Compute conflict statistics for two clients in the same slot.

    All lease pairs conflict, and the closest pair is adjacent in the merged order.
    """

    def update_min_gap(acc: Column, x: Column) -> Column:
        gap = F.when(x["is_a"] != acc["is_a"], x["at"] - acc["at"])
        return F.struct(
            x["at"].alias("at"),
            x["is_a"].alias("is_a"),
            F.least(acc["gap"], gap).alias("gap"),
        )

    initial = F.lit(None).cast("struct<at long, is_a boolean, gap long>")
    min_gap = F.aggregate(_merge_lease_times(a, b), initial, update_min_gap)["gap"]
    return _conflict_stats(
        a["leases"] * b["leases"],
        F.least(_first_lease_time(a), _first_lease_time(b)),
        min_gap,
    )


def _conflicts_across_slots(a: Column, b: Column, slot_ms: int) -> Column:
    """Compute conflict statistics when ``b`` is in the slot after ``a``.

    A lease pair conflicts if the offset of ``b`` within its slot is at most that of ``a``.
    """

    def count_pairs(acc: Column, x: Column) -> Column:
        a_count = F.when(x["is_a"], x["leases"]).otherwise(0)
        b_running_count = acc["b_so_far"] + x["leases"] - a_count
        return F.struct(
            b_running_count.alias("b_so_far"),
            (acc["pairs"] + a_count * acc["b_so_far"]).alias("pairs"),
        )

    initial = F.struct(F.lit(0), F.lit(0)).cast("struct<b_so_far long, pairs long>")
    first_offset = F.get(
        F.filter(a["moments"], lambda x: x["at"] >= _first_lease_time(b)), 0
    )["at"]
    return _conflict_stats(
        F.aggregate(_merge_lease_times(a, b), initial, count_pairs)["pairs"],
        first_offset,
        slot_ms + _first_lease_time(b) - _last_lease_time(a),
    )
