"""Mixing sources to target weights over the course of training.

Each source has a weight schedule: a weight at the start of training and one
at its end, changing evenly in between. Its integral over training is the
source's share of all words. A source gives at most ``max_repeats`` times its
own words; what it cannot give is shared out again by weight.

Within a source, documents line up in a fixed pseudo-random order. The words
in front of a document are the source's demand at the moment it is used, so
inverting the schedule's integral gives the document's position in training.

A missing text has size 0 and is never taken. A missing source is a source of
its own. Repeated rows are separate documents. An empty table gives an empty
mix. Reruns over the same rows agree.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskflow.llm.columns import whole_row, words_of
from deskflow.session import fresh_work_dir
from deskflow.sources.tables import read_table

MAX_REPEATS = 3
# Each source's order is cut into 2**12 runs, which are summed before they are
# lined up, so that no source, however large, has to be sorted in one task.
_RUN_SHIFT = 52


class Schedule(NamedTuple):
    """Weight of a source at the start and at the end of training."""
    start: float
    end: float

    @property
    def mean(self) -> float:
        return (self.start + self.end) / 2


def curriculum(rank: int) -> Schedule:
    """Weights 1, 2, 3, repeating along the ordered sources. Every second
    source fades out over training, the others fade in."""
    weight = 1 + rank % 3
    return Schedule(1.5 * weight, 0.5 * weight) if rank % 2 else Schedule(0.5 * weight, 1.5 * weight)


def share_out(total: float, sizes: list[int], weights: list[float], max_repeats: float = MAX_REPEATS) -> list[float]:
    """Words to take from each source: ``total`` by weight, at most
    ``max_repeats`` times a source's size, the excess again by weight."""
    targets = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), float(total)
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight >= max_repeats * sizes[i]}
        for i in full or open_:
            targets[i] = float(max_repeats * sizes[i]) if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def _source_plan(rows: DataFrame, schedule_of: Callable[[int], Schedule]) -> DataFrame:
    """Size, target and schedule of every source. There is one row a source,
    so the driver can hold them and Spark may copy them to every task."""
    found = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found = sorted(found, key=lambda r: (r.source is None, r.source or ""))
    schedules = [schedule_of(i) for i in range(len(found))]
    sizes = [r["size"] for r in found]
    targets = share_out(sum(sizes), sizes, [s.mean for s in schedules])
    planned = [("" if r.source is None else "=" + r.source, r["size"], t, s.start / s.mean) for r, t, s in zip(found, targets, schedules)]
    return rows.sparkSession.createDataFrame(
        planned, "line string, source_size bigint, target double, opening double")


def _position(done: Column, opening: Column) -> Column:
    """When a source has given the share ``done`` of its words.

    With a weight going evenly from ``opening`` to ``2 - opening`` times its
    mean, the share given by time t is ``opening * t + (1 - opening) * t**2``.
    """
    bend = 1 - opening
    return F.when(F.abs(bend) < 1e-9, done).otherwise(
        (F.sqrt(F.greatest(opening * opening + 4 * bend * done, F.lit(0.0))) - opening) / (2 * bend))


def plan_mix(rows: DataFrame, schedule_of: Callable[[int], Schedule] = curriculum) -> DataFrame:
    """Add to rows of ``key``, ``source`` and ``size`` what the mix takes.

    ``copies`` is how often a row is taken, ``taken`` the words that makes,
    ``before`` the words of its source in front of it. Further columns, such as
    the document itself, are kept for rows that are taken and empty for others.
    """
    # Lines are sources with a name for the missing one, so that they can be joined on.
    line = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    place = F.xxhash64("key", "size")
    order = rows.select("*", line.alias("line"), place.alias("place"), F.shiftrightunsigned(place, _RUN_SHIFT).alias("run"))
    runs = order.groupBy("line", "run").agg(F.sum("size").alias("run_size"))
    earlier = Window.partitionBy("line").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("line", "run", F.coalesce(F.sum("run_size").over(earlier), F.lit(0)).alias("run_start"))
    runs = runs.join(F.broadcast(_source_plan(rows, schedule_of)), "line")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    # What full rounds leave of the target goes to the first documents in line.
    left = F.col("target") - whole * F.col("source_size")

    # Documents behind a source's last run that is taken stay behind when the others are lined up.
    last = runs.where((whole > 0) | (F.col("run_start") < left)).groupBy("line").agg(F.max("run").alias("last_run"))
    further = [c for c in rows.columns if c not in ("key", "source", "size")]
    order = order.join(F.broadcast(last), "line", "left").withColumns(
        {c: F.when(F.col("run") <= F.col("last_run"), F.col(c)) for c in further}).drop("last_run")
    within = Window.partitionBy("line", "run").orderBy("place", "key").rowsBetween(Window.unboundedPreceding, -1)
    lined = order.withColumn("in_run", F.coalesce(F.sum("size").over(within), F.lit(0))).join(runs, ["line", "run"])
    before = F.col("run_start") + F.col("in_run")
    copies = F.when(F.col("size") == 0, 0).otherwise(
        whole + F.when(before + F.col("size") / 2 < left, 1).otherwise(0)).cast("int")
    mixed = lined.select(*rows.columns, "source_size", "target", "opening", before.alias("before"),
                         copies.alias("copies"), (copies * F.col("size")).cast("bigint").alias("taken"))
    return mixed.withColumns({c: F.when(F.col("copies") > 0, F.col(c)) for c in further})


def _position_of_copy(copy: Column) -> Column:
    done = (copy * F.col("source_size") + F.col("before") + F.col("size") / 2) / F.col("target")
    return _position(F.least(done, F.lit(1.0)), F.col("opening"))


def _sized(docs: DataFrame, *keep: Column) -> DataFrame:
    return docs.select(F.col("doc_id").alias("key"), "source", F.size(words_of(F.col("text"))).cast("bigint").alias("size"),
                       *keep)


def _placed(docs: DataFrame, schedule_of: Callable[[int], Schedule]) -> DataFrame:
    """A row for every copy the mix takes, with its ``position`` in training and
    the document as ``row``. A document that isn't taken has one row without a
    position. ``number`` tells the documents apart."""
    mixed = plan_mix(_sized(docs, whole_row()), schedule_of).withColumn("number", F.monotonically_increasing_id())
    copies = mixed.select("*", F.explode(F.sequence(F.lit(0), F.greatest("copies", F.lit(1)) - 1)).alias("copy"))
    return copies.withColumn("position", F.when(F.col("copies") > 0, _position_of_copy(F.col("copy"))))


def training_order(docs: DataFrame, schedule_of: Callable[[int], Schedule] = curriculum) -> DataFrame:
    """The documents as training reads them: each as often as it is taken, all
    sorted by position, with the columns of ``docs``."""
    placed = _placed(docs, schedule_of).where("copies > 0").select("row", "key", "position")
    return placed.orderBy("position", "key").select("row.*")


def taken_from(docs: DataFrame, schedule_of: Callable[[int], Schedule] = curriculum) -> DataFrame:
    """What the mix takes of every document, counted from the texts in training order.

    ``taken`` are the words read from the document, ``position`` tells when it
    is first read, and ``words_before`` how many words are read until then. The
    last two are missing for a document that isn't taken.
    """
    spark = docs.sparkSession
    folder = fresh_work_dir(spark, "mixture")
    mix = _placed(docs, schedule_of).orderBy("position", "key", "number")
    words = F.when(F.col("position").isNull(), 0).otherwise(F.size(words_of(F.col("row.text")))).cast("bigint")
    mix.select(F.spark_partition_id().alias("part"), "number", F.col("key").alias("doc_id"), "size", "source_size", "target",
               "position", words.alias("words")).write.parquet(folder)
    read = spark.read.parquet(folder)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One small row a part is lined up in one place, documents only within parts.
    parts = read.groupBy("part").agg(F.sum("words").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    within = before.partitionBy("part").orderBy("position", "doc_id", "number")
    placed = read.withColumn("in_part", F.coalesce(F.sum("words").over(within), F.lit(0))).join(parts, "part")
    start = F.when(F.col("position").isNotNull(), F.col("part_start") + F.col("in_part"))
    found = placed.groupBy("number", "doc_id", "size", "source_size", "target").agg(
        F.sum("words").alias("taken"), F.min("position").alias("position"), F.min(start).alias("words_before"))
    return found.drop("number")


def mix_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document, and when first."""
    return taken_from(read_table(spark, tables_dir, "documents"))
