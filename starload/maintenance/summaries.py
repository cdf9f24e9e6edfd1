"""Summary tables updated incrementally per batch, with no limit on how late events can arrive.

Redelivered records are exact copies, so they arrive in the same batch as the original. Replayed batches are skipped.
A batch is rejected if it arrives out of order or reuses a batch number with different content.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.epochs import utc_date
from starload.functions.messages import is_error
from starload.functions.values import or_empty
from starload.operators.positions import POSITION
from starload.plans.transform import events, leases
from starload.session import checkpoint
from starload.warehouse.catalog import Warehouse
from starload.warehouse.journal import Journal, fingerprint
from starload.warehouse.layers import LayeredTable
from starload.warehouse.updates import WRITTEN_BY, fold_in

LEASE_DETAILS = ["ip", "client_name", "opt82", "host"]


class CurrentLeases:
    """``dw.current_leases``: the latest lease per client. Each batch adds a layer containing only its clients."""

    def __init__(self, warehouse: Warehouse):
        self.layers = LayeredTable(warehouse, "dw.current_leases", self._per_client)
        self._journal = Journal(warehouse, "dw.current_leases_batches")

    def merge(self, batch_df: DataFrame, batch_no: int) -> None:
        leases_df = leases(batch_df, "mac", "log_timestamp", *LEASE_DETAILS).select(
            "mac",
            F.struct("log_timestamp", *POSITION, *LEASE_DETAILS).alias("latest"),
            F.col("log_timestamp").alias("first_seen"),
            F.lit(1).alias("leases"),
        )
        _apply_batch_once(
            self._journal, self._per_client(leases_df), batch_no, self.layers.add
        )

    def read(self) -> DataFrame:
        detail_cols = [F.col("latest")[name].alias(name) for name in LEASE_DETAILS]
        last_seen = F.col("latest.log_timestamp").alias("last_seen")
        return self.layers.read().select(
            "mac", *detail_cols, "first_seen", last_seen, "leases"
        )

    @staticmethod
    def _per_client(df: DataFrame) -> DataFrame:
        return df.groupBy("mac").agg(
            F.max("latest").alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.sum("leases").alias("leases"),
        )


class DailySummary:
    """``dw.daily_host_summary``: daily event and error counts per host, based on the device timestamp."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("dw.daily_host_summary", {"log_date": "date"})
        self._journal = Journal(warehouse, "dw.daily_host_summary_batches")

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        """Merge the batch into the summary, overwriting only the affected date partitions."""
        events_df = events(
            batch_df.dropna(subset="log_timestamp"),
            utc_date("log_timestamp").alias("log_date"),
            or_empty("host").alias("host"),
            F.when(is_error(), 1).otherwise(0).alias("errors"),
        ).withColumn("events", F.lit(1))
        merge_fn = partial(fold_in, self.table, combine=self._per_day)
        _apply_batch_once(self._journal, self._per_day(events_df), batch_no, merge_fn)

    def read(self) -> DataFrame:
        return self.table.read().select(
            "log_date", "host", "events", "errors", WRITTEN_BY
        )

    @staticmethod
    def _per_day(df: DataFrame) -> DataFrame:
        return df.groupBy("log_date", "host").agg(
            F.sum("events").alias("events"), F.sum("errors").alias("errors")
        )


def _apply_batch_once(
    journal: Journal,
    updates_df: DataFrame,
    batch_no: int,
    apply_fn: Callable[[DataFrame, int], None],
) -> None:
    updates_df = checkpoint(updates_df)
    batch_fingerprint = updates_df.agg(fingerprint(updates_df)).first()[0]
    if not journal.is_repeat(batch_no, batch_fingerprint, journal.finished()):
        apply_fn(updates_df, batch_no)
        journal.add(batch_no, batch_fingerprint)
