"""Ticket milestones maintained continuously from arriving history rows.

History rows land as Parquet files in a landing folder, in any order and
batching, some days after they happened. A Structured Streaming query
keeps one aggregate per ticket in the state store:

- first pickup, latest 'new' entry, latest resolution, row count: all are
  ``min``/``max``/``count``, so a late row simply updates its ticket;
- there is no watermark, so no row is ever dropped as late;
- the checkpoint holds source offsets and per-ticket state, so a restarted
  query resumes where it stopped without counting a file twice.

The result is one table that is updated in place. Tickets are spread over a
fixed number of buckets, and each bucket has two slots. A micro-batch emits only
the tickets it changed (update mode); it rewrites only their buckets, each into
the slot that readers don't use, and then publishes in one atomic step which
slots hold. A batch that was stopped before that leaves the table as it was and
is repeated; a batch that was published is skipped when it is replayed. The
table never has more than two folders per bucket.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskflow.plans.tickets import PICKUP_ACTIONS, STATUS_NEW, STATUS_RESOLVED
from deskflow.sources.paths import publish_text, read_text
from deskflow.sources.tables import SCHEMAS

MILESTONE_COLUMNS = ("ticket_id", "first_pickup_at", "last_new_at", "resolved_at", "row_count")
MILESTONES = ("ticket_id BIGINT, first_pickup_at TIMESTAMP_NTZ, last_new_at TIMESTAMP_NTZ, resolved_at TIMESTAMP_NTZ, "
              "row_count BIGINT")
# A bucket is rewritten whole, so choose enough that one is quickly written.
BUCKETS = 64
CURRENT = "_current"


def milestone_aggregate(history: DataFrame) -> DataFrame:
    """Per-ticket milestones of a batch or streaming frame of history rows."""
    action_at = F.col("action_at")
    return history.groupBy("ticket_id").agg(
        F.min(F.when(F.col("action").isin(*PICKUP_ACTIONS), action_at)).alias("first_pickup_at"),
        F.max(F.when(F.col("status_id") == F.lit(STATUS_NEW), action_at)).alias("last_new_at"),
        F.max(F.when(F.col("status_id") == F.lit(STATUS_RESOLVED), action_at)).alias("resolved_at"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
    )


def history_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming frame over every Parquet file under ``landing_dir``."""
    reader = spark.readStream.schema(SCHEMAS["ticket_history"]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


class Published(NamedTuple):
    """What readers see: the last batch, and the slot of each bucket (``-`` for none)."""
    batch: int
    slots: str


def _published(spark: SparkSession, result_dir: str) -> Published | None:
    text = read_text(spark, f"{result_dir}/{CURRENT}")
    return None if text is None else Published(**json.loads(text))


def _read_buckets(spark: SparkSession, result_dir: str, slots: str, buckets) -> DataFrame:
    """The published rows of some buckets."""
    paths = [f"{result_dir}/slot={slots[b]}/bucket={b}" for b in buckets if slots[b] != "-"]
    if not paths:
        return spark.createDataFrame([], MILESTONES)
    return spark.read.schema(MILESTONES).parquet(*paths)


def update_milestones(changed: DataFrame, batch_id: int, result_dir: str, buckets: int = BUCKETS) -> None:
    """Replace or add the rows of ``changed`` in the result table.

    ``buckets`` counts when the table is new; later updates keep its number.
    """
    spark = changed.sparkSession
    before = _published(spark, result_dir) or Published(-1, "-" * buckets)
    if batch_id <= before.batch:
        return
    changed = changed.select(*MILESTONE_COLUMNS, F.pmod(F.xxhash64("ticket_id"), F.lit(len(before.slots))).alias("bucket"))
    changed = changed.persist()
    touched = sorted(r.bucket for r in changed.select("bucket").distinct().collect())
    kept = _read_buckets(spark, result_dir, before.slots, touched).join(changed.select("ticket_id"), "ticket_id", "left_anti")
    kept = kept.withColumn("bucket", F.pmod(F.xxhash64("ticket_id"), F.lit(len(before.slots))))
    slots = list(before.slots)
    for bucket in touched:
        slots[bucket] = "1" if slots[bucket] == "0" else "0"
    slot = F.substring(F.lit("".join(slots)), F.col("bucket").cast("int") + 1, F.lit(1))
    if touched:
        rows = changed.unionByName(kept).withColumn("slot", slot)
        (rows.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("slot", "bucket").parquet(result_dir))
    changed.unpersist()
    publish_text(spark, f"{result_dir}/{CURRENT}", json.dumps(Published(batch_id, "".join(slots))._asdict()))


def start_milestones(spark: SparkSession, landing_dir: str, result_dir: str, checkpoint_dir: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None,
                     processing_time: str = "1 minute", buckets: int = BUCKETS) -> StreamingQuery:
    """Start (or resume from ``checkpoint_dir``) the milestone stream.

    ``available_now`` processes every file that has landed and stops; pass
    false for a continuously running query with the given trigger interval.
    """
    updates = milestone_aggregate(history_stream(spark, landing_dir, max_files_per_trigger))
    writer = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda batch, batch_id: update_milestones(batch, batch_id, result_dir, buckets)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def current_milestones(spark: SparkSession, result_dir: str) -> DataFrame:
    """The milestones of every ticket, as of the last published batch."""
    published = _published(spark, result_dir) or Published(-1, "")
    return _read_buckets(spark, result_dir, published.slots, range(len(published.slots)))
