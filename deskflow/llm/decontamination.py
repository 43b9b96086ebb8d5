"""Documents that contain passages of benchmark items.

A document is hit where it repeats a window: ``WINDOW`` consecutive words of an
item, or the whole item if that is shorter. Windows are found by winnowing:
both sides keep the minimum hash of short word runs within every window, which
any two equal windows are sure to share. Shared fingerprints are then extended
to exact hits by comparing the words themselves.

1. The benchmark's fingerprints set bits in a filter of a fixed size, which
   every task gets. It passes all fingerprints of the benchmark and a few others.
2. One pass over the documents counts words and keeps the words and fingerprints
   of those with any passing fingerprint; other texts are never moved.
3. A join on fingerprints gives the items each of these may contain, and the
   hits are extended and counted.

A missing or empty text has no words and no hits; an item without words is
never found. Repeated document rows each get their result; repeated item ids
count as one item for each different text. Empty tables are allowed on either
side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.llm.batches import lean
from deskflow.llm.columns import whole_row
from deskflow.llm.words import WordHashes, gram_hashes
from deskflow.session import fresh_work_dir
from deskflow.sources.tables import read_table

WINDOW = 13
# Share of a document's words, one in this many, from which it is contaminated.
CONTAMINATED_FROM = 20
# Bits of the fingerprint filter, as a power of two: 16 MB, whatever the data.
FILTER_BITS = 27

# Letters become lower case; everything but digits, letters and bytes of
# characters beyond ASCII becomes a space.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isdigit() else ord(chr(b).lower()) if chr(b).isalpha() else 32
                    for b in range(256))


def words_in(text: str | None) -> list[bytes]:
    """Lower-case words of letters, digits and characters beyond ASCII."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def fingerprints(hashes: np.ndarray, window: int) -> np.ndarray:
    """Distinct minimum hashes of the word runs inside every window of
    ``window`` words. Equal windows have equal minima."""
    run = (window + 1) // 2
    grams = gram_hashes(hashes, run)
    width = window - run + 1
    if len(grams) < width:
        return np.empty(0, np.int64)
    low = np.lib.stride_tricks.sliding_window_view(grams, width).min(axis=1)
    # Windows of different lengths must not match each other.
    return np.unique(low ^ np.uint64(window)).view(np.int64)


def _item_prints(benchmark: DataFrame) -> DataFrame:
    """Every item's text with its window length and fingerprints."""
    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in lean(batches):
            words = [words_in(text) for text in batch["text"]]
            window = [min(len(w), WINDOW) for w in words]
            found = [fingerprints(hashes.of(w), n) if n else np.empty(0, np.int64) for w, n in zip(words, window)]
            yield pd.DataFrame({"item_id": batch["item_id"], "item_words": [b" ".join(w) for w in words],
                                "window": window, "prints": found})

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id IS NOT NULL")
    return items.mapInPandas(prints, "item_id string, item_words binary, window int, prints array<bigint>") \
        .where("window > 0")


def _filter_of(prints: DataFrame) -> np.ndarray:
    """A bit for every fingerprint's leading bits. The driver gets at most one
    number for each 64 bits of the filter."""
    place = F.shiftrightunsigned("print", 64 - FILTER_BITS)
    bits = prints.groupBy(F.shiftright(place, 6).alias("cell")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(print, {64 - FILTER_BITS}) & 63 AS int))")).alias("bits"))
    found = bits.toPandas()
    cells = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    cells[found["cell"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return cells


def _passing(prints: np.ndarray, cells: np.ndarray) -> np.ndarray:
    place = prints.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return prints[(cells[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1]


def hit_words(words: Sequence[bytes], items: dict[str, list[bytes]], hashes: WordHashes) -> tuple[int, list[str]]:
    """How many words lie inside a window of any item, and the items found.

    ``items`` holds each item's words joined by spaces.
    """
    own = hashes.of(words)
    grams: dict[int, np.ndarray] = {}
    inside = np.zeros(len(words) + 1, np.int64)
    found = []
    for item_id, texts in items.items():
        there = False
        for text in texts:
            item = text.split()
            size = min(len(item), WINDOW)
            if size not in grams:
                grams[size] = gram_hashes(own, size)
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)}
            for at in np.flatnonzero(np.isin(grams[size], gram_hashes(hashes.of(item), size))):
                if tuple(words[at:at + size]) in windows:
                    inside[at] += 1
                    inside[at + size] -= 1
                    there = True
        if there:
            found.append(item_id)
    return int(np.count_nonzero(np.cumsum(inside[:-1]))), sorted(found)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every row of ``docs`` (``key``, ``text``): ``key``, ``n_words``,
    ``n_hit`` and ``items``, the ids of the items with hits."""
    spark = docs.sparkSession
    folder = fresh_work_dir(spark, "decontamination")
    _item_prints(benchmark).write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    prints = items.select("item_id", "item_words", F.explode("prints").alias("print"))
    windows = [r["window"] for r in items.select("window").distinct().collect()]  # at most WINDOW numbers
    cells = spark.sparkContext.broadcast(_filter_of(prints.select("print")))

    def screen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in lean(batches):
            words = [words_in(text) for text in batch["text"]]
            passing = []
            for w in words:
                own = hashes.of(w)
                kept = [_passing(fingerprints(own, n), cells.value) for n in windows]
                passing.append(np.concatenate(kept) if kept else np.empty(0, np.int64))
            yield pd.DataFrame({"key": batch["key"], "n_words": list(map(len, words)), "prints": passing,
                                "words": [b" ".join(w) if len(p) else None for w, p in zip(words, passing)]})

    docs.select("key", "text").mapInPandas(
        screen, "key bigint, n_words bigint, prints array<bigint>, words binary").write.parquet(f"{folder}/screened")
    screened = spark.read.parquet(f"{folder}/screened")
    suspects = screened.where("words IS NOT NULL")
    pairs = suspects.select("key", F.explode("prints").alias("print")).join(prints.select("print", "item_id"), "print")
    named = pairs.select("key", "item_id").distinct().join(items.select("item_id", "item_words"), "item_id")
    named = named.groupBy("key").agg(F.collect_set(F.struct("item_id", "item_words")).alias("items"))

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in lean(batches):
            rows = []
            for text, named_items in zip(batch["words"], batch["items"]):
                by_id: dict[str, list[bytes]] = {}
                for item in named_items if named_items is not None else ():
                    by_id.setdefault(item["item_id"], []).append(bytes(item["item_words"]))
                rows.append(hit_words(bytes(text).split(), by_id, hashes))
            yield pd.DataFrame({"key": batch["key"], "n_words": batch["n_words"],
                                "n_hit": [n for n, _ in rows], "items": [found for _, found in rows]})

    result = "key bigint, n_words bigint, n_hit bigint, items array<string>"
    hits = suspects.select("key", "n_words", "words").join(named, "key", "left").mapInPandas(extend, result)
    clean = screened.where("words IS NULL").select(
        "key", "n_words", F.lit(0).cast("bigint").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    return clean.union(hits)


def is_contaminated(n_hit, n_words):
    """The rule that decides: some hit, and at least one word in twenty."""
    return (n_hit > 0) & (CONTAMINATED_FROM * n_hit >= n_words)


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns.

    Whether a row stays depends on its text alone, so missing and repeated ids
    don't matter. Texts are told apart by 64-bit hashes.
    """
    found = find_contamination(docs.select(F.xxhash64("text").alias("key"), "text"), benchmark)
    bad = found.where(is_contaminated(F.col("n_hit"), F.col("n_words"))).select("key").distinct()
    rows = docs.select(whole_row())
    return rows.join(bad, F.xxhash64("row.text") == bad["key"], "left_anti").select("row.*")


def contamination_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and benchmark hits of every document, and whether they taint it."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("key"), "text")
    found = find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        F.col("key").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))
