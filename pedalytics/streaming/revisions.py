"""Keep sums over current order versions up to date as revisions stream in.

Two append-only Parquet tables hold the state of a job:

* ``contributions``: for every order version that replaced an earlier one,
  what the order counts for ``now`` and what it counted for ``before``
  (null where it does not count, for example once it is cancelled). The
  earlier part is copied from the stored row, so a retraction removes
  exactly what was added, even if the customer's store changed since.
* ``changes``: the signed sums of those two parts, per micro-batch and group.

A micro-batch compares its orders with the contributions of earlier batches
only, and appends only rows that it has not yet written under its batch id.
A replayed batch therefore finds or completes its own rows, and nothing is
counted twice. Current sums are the total of the changes of each group,
which is far less to read than the orders.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from pedalytics.operators.appended import append_new, read_appended, within_range
from pedalytics.operators.versions import ORDER_KEY, ORDER_VERSION, latest_versions

BATCH = "batch_id"
ROWS = "contributing_rows"
SUM_TYPE = T.DecimalType(38, 4)


class RevisedSums:
    """Sums of ``measures`` per group over the current version of every order, stored under ``path``."""

    def __init__(self, path: str, groups: Sequence[T.StructField], measures: Sequence[str]) -> None:
        self.groups = [f.name for f in groups]
        self.measures = list(measures)
        self.contributions_path, self.changes_path = f"{path}/contributions", f"{path}/changes"
        self.part = T.StructType(list(groups) + [T.StructField(m, SUM_TYPE) for m in measures])
        self.contributions = T.StructType([
            T.StructField(BATCH, T.LongType()), T.StructField(ORDER_KEY, T.LongType()),
            T.StructField(ORDER_VERSION, T.IntegerType()), T.StructField("now", self.part), T.StructField("before", self.part),
        ])
        sums = [f for m in measures for f in (T.StructField(m, SUM_TYPE), T.StructField(f"{m}_values", T.LongType()))]
        self.changes = T.StructType([T.StructField(BATCH, T.LongType()), *groups, T.StructField(ROWS, T.LongType()), *sums])

    def apply(self, batch: DataFrame, batch_id: int, contribution_of: Callable[[DataFrame], DataFrame]) -> None:
        """Count a micro-batch of header rows.

        ``contribution_of`` maps orders to one row each with the order id,
        the groups and the measures, and leaves out orders that do not count.
        """
        self.record_contributions(batch, batch_id, contribution_of)
        self.record_changes(batch.sparkSession, batch_id)

    def record_contributions(self, batch: DataFrame, batch_id: int, contribution_of: Callable[[DataFrame], DataFrame]) -> None:
        stored = read_appended(batch.sparkSession, self.contributions_path, self.contributions)
        earlier = latest_versions(within_range(stored.filter(F.col(BATCH) < batch_id), batch, ORDER_KEY), ORDER_KEY, ORDER_VERSION)
        earlier = earlier.select(ORDER_KEY, F.col(ORDER_VERSION).alias("stored_version"), F.col("now").alias("before"))
        newer = latest_versions(batch, ORDER_KEY, ORDER_VERSION).join(earlier, ORDER_KEY, "left").filter(
            F.col("stored_version").isNull() | (F.col(ORDER_VERSION) > F.col("stored_version"))
        )
        now = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.part.fields])
        counted = contribution_of(newer.drop("stored_version", "before")).select(ORDER_KEY, now.alias("now"))
        rows = newer.select(ORDER_KEY, ORDER_VERSION, "before").join(counted, ORDER_KEY, "left")
        rows = rows.select(F.lit(batch_id).cast("long").alias(BATCH), ORDER_KEY, ORDER_VERSION, "now", "before")
        append_new(rows, stored.filter(F.col(BATCH) == batch_id), self.contributions_path, [ORDER_KEY])

    def record_changes(self, spark: SparkSession, batch_id: int) -> None:
        rows = read_appended(spark, self.contributions_path, self.contributions).filter(F.col(BATCH) == batch_id)
        parts = [F.struct(F.lit(sign).alias("sign"), F.col(side).alias("part")) for sign, side in ((1, "now"), (-1, "before"))]
        signed = rows.select(F.inline(F.array(*parts))).filter(F.col("part").isNotNull()).select("sign", "part.*")
        sums = [
            c for m in self.measures for c in (
                F.coalesce(F.sum(F.col(m) * F.col("sign")), F.lit(0)).cast(SUM_TYPE).alias(m),
                F.coalesce(F.sum(F.when(F.col(m).isNotNull(), F.col("sign"))), F.lit(0)).alias(f"{m}_values"),
            )
        ]
        changes = signed.groupBy(*self.groups).agg(F.sum("sign").alias(ROWS), *sums)
        changes = changes.select(F.lit(batch_id).cast("long").alias(BATCH), *self.changes.fieldNames()[1:])
        stored = read_appended(spark, self.changes_path, self.changes).filter(F.col(BATCH) == batch_id)
        append_new(changes, stored, self.changes_path, self.groups)

    def read(self, spark: SparkSession) -> DataFrame:
        """Groups with their number of orders and their sums; a sum over only nulls is null."""
        changes = read_appended(spark, self.changes_path, self.changes)
        totals = changes.groupBy(*self.groups).agg(*[F.sum(c).alias(c) for c in self.changes.fieldNames()[len(self.groups) + 1 :]])
        values = [F.when(F.col(f"{m}_values") > 0, F.col(m)).alias(m) for m in self.measures]
        return totals.filter(F.col(ROWS) > 0).select(*self.groups, ROWS, *values)
