"""Continuous loading and continuously maintained reports.

``append_request_rows`` appends every streamed row to a Parquet table
through the file sink, whose commit log makes each micro-batch visible
exactly once, also when a stopped query is restarted on its checkpoint.

``add_stream_to_reports`` keeps reports current at the cost of what arrives.
Each micro-batch is counted and stored as a part of its own
(``sources.parts``); reading a report adds the parts up.  Nothing that was
stored before is read or written again, there is no streaming state, and a
replayed micro-batch replaces its own part.  ``streamed_report`` reads a
report, ``settle_reports`` stores all of them whole for the lookups, and
``compact_counts`` combines the parts from time to time.

``maintain_reports`` keeps stored reports current from one stream of request
rows.  One stateful aggregation holds the groups of every requested report
(the same one-pass expansion the batch refresh uses).  There is no
watermark: a late row with an old creation day simply adds to its own day's
group, and no group is ever dropped.  Each micro-batch emits the complete
counts; ``foreachBatch`` writes them once to a batch-numbered table (cutting
the lineage back to the state store) and stores every report from it as a
new committed version.  Replaying a micro-batch after a failure rewrites the
same table and stores the same contents again, so a restart neither loses
nor double counts.

``merge_stream_into_reports`` is the stateless alternative: it keeps no
streaming state at all.  Each micro-batch's rows are counted and merged into
the stored reports by batch id (``plans.refresh.merge_into_reports``), so
the stored reports are the only state, a replayed micro-batch is skipped,
and nothing grows in the state store however many plates there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicpulse.plans.refresh import merge_into_reports, store_reports
from civicpulse.plans.reports import (
    COUNTS_SCHEMA,
    DEFINITIONS,
    ReportDefinition,
    add_counts,
    all_report_counts,
    split_report,
)
from civicpulse.sources.parts import PartStore
from civicpulse.sources.store import ReportStore

COUNTS_TABLE = "streamedCounts"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def append_request_rows(rows: DataFrame, target: str, checkpoint: str, available_now: bool = True,
                        interval: str | None = None) -> StreamingQuery:
    """Starts appending a stream of request rows to the Parquet table at ``target``."""
    writer = (rows.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return _trigger(writer, available_now, interval).start(target)


def use_rocksdb_state(spark) -> None:
    """Keeps streaming state in RocksDB (off-heap, spilled to local disk) unless a provider is set.

    The plate report's state grows with the number of distinct plates; the
    default provider would hold it all on the JVM heap.
    """
    if STATE_PROVIDER_KEY not in spark.conf.getAll:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def maintain_reports(rows: DataFrame, store: ReportStore, checkpoint: str,
                     reports: Sequence[ReportDefinition] = DEFINITIONS,
                     available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Starts a query that keeps the stored ``reports`` equal to the counts over all streamed rows."""
    use_rocksdb_state(rows.sparkSession)
    counts = all_report_counts(rows, reports)
    staging = f"{store.root}/_stream_counts"

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{staging}/batch={batch_id}"
        batch.write.mode("overwrite").partitionBy("report").parquet(path)
        written = batch.sparkSession.read.schema(COUNTS_SCHEMA).parquet(path)
        store.write_many({r.name: split_report(written, r) for r in reports})

    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(store_batch))
    return _trigger(writer, available_now, interval).start()


def merge_stream_into_reports(rows: DataFrame, store: ReportStore, checkpoint: str,
                              reports: Sequence[ReportDefinition] = DEFINITIONS,
                              available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Starts a stateless query that adds each micro-batch's counts to the stored ``reports``.

    Every micro-batch is merged once: its commit carries the batch id, and a
    replay after a failure skips the reports that already have it.  The id
    includes the checkpoint folder, which belongs to one query and survives
    its restarts, so several queries can merge into one store.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_into_reports(batch, store, batch_id=f"{checkpoint}#{batch_id}", reports=reports)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge_batch)
    return _trigger(writer, available_now, interval).start()


def add_stream_to_reports(rows: DataFrame, parts: PartStore, checkpoint: str,
                          reports: Sequence[ReportDefinition] = DEFINITIONS,
                          available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Starts a query that stores each micro-batch's counts for the ``reports`` as a part of its own.

    A part is named by the checkpoint folder, which belongs to one query and
    survives its restarts, and the batch number, so several queries can add to
    the same reports.
    """

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        # Ordered by report, so that reading one report skips the others' row groups.
        counts = all_report_counts(batch, reports).select(*COUNTS_SCHEMA.names)
        parts.write(COUNTS_TABLE, f"{checkpoint}#{batch_id}", counts.sortWithinPartitions("report"))

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add_batch)
    return _trigger(writer, available_now, interval).start()


def streamed_report(parts: PartStore, report: ReportDefinition) -> DataFrame:
    """A report's groups and counts over everything that has arrived."""
    counts = parts.read(COUNTS_TABLE, COUNTS_SCHEMA).where(F.col("report") == report.name)
    return split_report(add_counts(counts), report)


def settle_reports(parts: PartStore, store: ReportStore, reports: Sequence[ReportDefinition] = DEFINITIONS) -> None:
    """Stores the ``reports`` whole, as the lookups read them."""
    store_reports(store, [(r, streamed_report(parts, r)) for r in reports])


def compact_counts(parts: PartStore) -> None:
    """Adds the stored parts up into one."""
    parts.compact(COUNTS_TABLE, COUNTS_SCHEMA, lambda counts: add_counts(counts).sortWithinPartitions("report"))
