"""Groups of documents whose texts are equal or nearly so.

Texts are compared by their shingles, runs of ``SHINGLE`` words. A shingle
weighs ``1 + ln(repeats in the text)``, less if a large share of all documents
has it. Two texts are near copies if their Jaccard similarity is at least
``SIMILAR``, weighted or with every distinct shingle counting once; so a text
isn't kept apart because many others have what it shares. A group is all texts
that such links connect.

1. One pass counts in how many documents each shingle occurs, by classes of its
   hash. The counts have a fixed size, whatever the data.
2. A second pass draws samples from each text by improved consistent weighted
   sampling. Each shingle falls into one of ``SAMPLES`` bins; the one with the
   least draw is the bin's sample, and an empty bin takes that of another.
   Equal texts are one text from here on.
3. Texts that agree in a band of samples meet in a bucket. Each is first
   compared with three hubs of its bucket: the text whose buckets are fullest,
   which in a group of copies is the one the others stem from, the first one,
   and one picked by chance, a different one in each band.
4. The exact similarity decides about these pairs, and links are followed to
   whole groups. This joins most copies with few comparisons.
5. Texts of a bucket that are still in different groups are compared with each
   other, and the links found join their groups.

Before two texts are compared, their sizes and sketches are. A sketch has a bit
for each class of shingles, which says if the text has an odd number of them.
Where two sketches differ, so do the texts; pairs that differ in too many bits
can't be similar and need no look at the texts. No similar pair is lost by it.

Missing, empty and blank texts have no shingles; they are grouped only if equal,
a missing text counting as an empty one. A text of fewer words than a shingle
is one shingle. Rows are told apart by their place, so repeated or missing ids
do no harm. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.llm.batches import lean
from deskflow.llm.columns import whole_row
from deskflow.llm.words import WordHashes, gram_hashes
from deskflow.operators.components import components
from deskflow.session import fresh_work_dir
from deskflow.sources.tables import read_table

SHINGLE = 5
SIMILAR = 0.8
# 99.99% of the pairs that are 80% alike agree in a band, and few unlike ones do.
BANDS, BAND_SAMPLES = 32, 6
SAMPLES = BANDS * BAND_SAMPLES
# Shingles in more than one in this many documents weigh less, down to LEAST_WEIGHT.
COMMON = 10
LEAST_WEIGHT = 0.25
# Documents without any known shingle that the frequencies start from, so that
# those of a small table don't jump.
PRIOR_DOCUMENTS = 1000
CLASS_BITS, SLICES = 22, 64
# Numbers of 64 bits in a sketch.
SKETCH = 16
# Buckets are compared in blocks of about this many texts.
BLOCK = 500


def shingles(text: str | None, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a text, sorted, and how often each occurs."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.unique(gram_hashes(hashes.of(words), min(SHINGLE, len(words))), return_counts=True)


def class_weights(docs: DataFrame) -> np.ndarray:
    """Weight of the shingles in each hash class, from all documents. Each task
    sends its counts compressed, in slices that are added up side by side."""
    size = (1 << CLASS_BITS) // SLICES

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, total, rows = WordHashes(), np.zeros(1 << CLASS_BITS, np.uint32), 0
        for batch in lean(batches):
            rows += len(batch)
            for text in batch["text"]:
                np.add.at(total, (shingles(text, hashes)[0] >> np.uint64(64 - CLASS_BITS)).astype(np.int64), 1)
        yield pd.DataFrame({"slice": range(SLICES), "rows": rows,
                            "counts": [zlib.compress(part.astype(np.int64).tobytes(), 1) for part in total.reshape(SLICES, size)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, tuple[int, np.ndarray]] = {}
        for batch in lean(batches):
            for number, rows, counts in zip(batch["slice"], batch["rows"], batch["counts"]):
                before, total = sums.get(number, (0, 0))
                sums[number] = before + rows, total + np.frombuffer(zlib.decompress(counts), np.int64)
        for number, (rows, total) in sums.items():
            yield pd.DataFrame({"slice": [number], "rows": [rows], "counts": [zlib.compress(total.tobytes(), 1)]})

    schema = "slice int, rows bigint, counts binary"
    found = docs.select("text").mapInPandas(count, schema).repartition("slice").mapInPandas(add, schema).collect()
    often, documents = np.zeros((SLICES, size), np.float32), PRIOR_DOCUMENTS
    for row in found:
        often[row["slice"]] = np.frombuffer(zlib.decompress(row["counts"]), np.int64)
        documents = PRIOR_DOCUMENTS + row["rows"]
    often = often.ravel()
    rarity = np.log(documents / np.maximum(often, 1)) / np.log(COMMON)
    return np.clip(rarity, LEAST_WEIGHT, 1).astype(np.float32)


def weigh(found: np.ndarray, repeats: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (1 + np.log(repeats)) * weights[(found >> np.uint64(64 - CLASS_BITS)).astype(np.int64)]


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Similarity of two texts given as sorted shingles and their weights."""
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][in_a], b[1][in_b]).sum()
    either = a[1].sum() + b[1].sum() - shared
    return float(shared / either) if either else 1.0


def plain_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two texts given as sorted shingles that all count once."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    either = len(a) + len(b) - shared
    return shared / either if either else 1.0


def _mixed(x: np.ndarray, salt: int) -> np.ndarray:
    x = x + np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _draw(x: np.ndarray, salt: int) -> np.ndarray:
    """Even draws between 0 and 1 that depend only on the hash and the salt."""
    return ((_mixed(x, salt) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


# For every bin, the order in which it looks for a bin that has a sample.
_LOOK = np.array([[i, *(j for j in np.random.default_rng(i).permutation(SAMPLES) if j != i)] for i in range(SAMPLES)])


def sample(found: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A text's samples. Two texts agree in each with a chance of about their
    weighted Jaccard similarity. There must be at least one shingle."""
    r = -np.log(_draw(found, 1) * _draw(found, 2))
    c = -np.log(_draw(found, 3) * _draw(found, 4))
    beta = _draw(found, 5)
    t = np.floor(np.log(weight) / r + beta)
    rank = np.log(c) - r * (t - beta) - r
    # Order-keeping whole numbers of the ranks, with the sample's identity below.
    bits = rank.astype(np.float32).view(np.int32).astype(np.int64)
    ordered = (np.where(bits < 0, ~bits & 0xFFFFFFFF, bits | 0x80000000)).astype(np.uint64)
    which = _mixed(found ^ t.astype(np.int64).view(np.uint64), 6) >> np.uint64(32)
    least = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, (_mixed(found, 7) % np.uint64(SAMPLES)).astype(np.int64), ordered << np.uint64(32) | which)
    filled = least != np.iinfo(np.uint64).max
    if filled.all():
        return least
    return least[_LOOK[np.arange(SAMPLES), filled[_LOOK].argmax(axis=1)]]


def band_keys(samples: np.ndarray) -> np.ndarray:
    key = np.arange(BANDS, dtype=np.uint64)
    for part in samples.reshape(BANDS, BAND_SAMPLES).T:
        key = _mixed(key ^ part, 8)
    return key.view(np.int64)


def sketch(found: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The sketch of a text's shingles, of those that weigh at least 1."""
    place = _mixed(found[weight >= 1], 9) % np.uint64(64 * SKETCH)
    odd = np.bincount(place.astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_be_similar(x: str, y: str) -> str:
    """Condition that two texts with ``mass``, ``kinds`` and ``sketch`` fulfil if they are similar.

    What the texts don't share weighs at least 1 for each bit that differs. In
    similar texts it is at most ``(1 - SIMILAR) / (1 + SIMILAR)`` of both together.
    """
    differing = " + ".join(f"bit_count({x}.sketch[{i}] ^ {y}.sketch[{i}])" for i in range(SKETCH))
    most = (1 - SIMILAR) / (1 + SIMILAR) + 1e-6
    sizes = " OR ".join(f"least({x}.{size}, {y}.{size}) >= {SIMILAR - 1e-6} * greatest({x}.{size}, {y}.{size})" for size in ("mass", "kinds"))
    return f"({sizes}) AND {differing} <= {most} * greatest({x}.mass + {y}.mass, {x}.kinds + {y}.kinds)"


def _candidates(bands: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of texts and hubs of their buckets, from rows of ``text_no`` and ``band``."""
    sizes = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = bands.join(sizes, "band")
    central = shared.groupBy("text_no").agg(F.sum("n").alias("fullness"))
    shared = shared.select("text_no", "band").join(central, "text_no")
    hubs = shared.groupBy("band").agg(
        F.max(F.struct("fullness", "text_no")).alias("fullest"), F.min("text_no").alias("first"),
        F.min(F.struct(F.xxhash64("text_no", "band").alias("place"), "text_no")).alias("any"))
    hubs = hubs.select("band", F.explode(F.array_distinct(F.array("fullest.text_no", "first", "any.text_no"))).alias("hub"))
    pairs = shared.select("band", "text_no").join(hubs, "band").where("text_no <> hub")
    pairs = pairs.select(F.least("text_no", "hub").alias("a"), F.greatest("text_no", "hub").alias("b")).distinct()
    values = F.struct("mass", "kinds", "sketch")
    for side, name in (("a", "x"), ("b", "y")):
        pairs = pairs.join(sketches.select(F.col("text_no").alias(side), values.alias(name)), side)
    return pairs.where(_may_be_similar("x", "y")).select("a", "b")


def _apart(bands: DataFrame, sketches: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of texts that share a band but not a group and may be similar.

    ``bands`` has rows of ``text_no`` and ``band``, and ``roots`` the ``root`` of
    each ``text_no`` that isn't one itself. The texts outside a bucket's largest
    group are compared with all of the bucket, in blocks, so that no bucket has
    to be compared in one task.
    """
    placed = bands.join(roots, "text_no", "left").withColumn("root", F.coalesce("root", "text_no"))
    parts = placed.groupBy("band", "root").agg(F.count(F.lit(1)).alias("n"))
    buckets = parts.groupBy("band").agg(F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("most")).where("n > most.n")
    buckets = buckets.select("band", F.col("most.root").alias("main"), F.ceil(F.col("n") / BLOCK).alias("blocks"),
                             F.ceil((F.col("n") - F.col("most.n")) / BLOCK).alias("other_blocks"))
    split = placed.join(buckets, "band").join(sketches, "text_no")
    own = lambda blocks: F.pmod(F.xxhash64("text_no"), F.col(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1))
    values = F.struct("text_no", "root", "mass", "kinds", "sketch")
    others = split.where("root <> main").select("band", "main", own("other_blocks").alias("i"), every("blocks").alias("j"), values.alias("x"))
    whole = split.select("band", every("other_blocks").alias("i"), own("blocks").alias("j"), values.alias("y"))
    apart = f"x.root <> y.root AND (y.root = main OR x.text_no < y.text_no) AND {_may_be_similar('x', 'y')}"
    met = others.join(whole, ["band", "i", "j"]).where(apart)
    return met.select(F.least("x.text_no", "y.text_no").alias("a"), F.greatest("x.text_no", "y.text_no").alias("b")).distinct()


def _verified(pairs: DataFrame, rows: DataFrame, weights, folder: str) -> DataFrame:
    """The pairs that are similar enough, judged by their whole texts.

    ``folder`` is a new folder for the pairs and the texts that they need.
    """
    spark = pairs.sparkSession
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("row_no")).distinct()
    rows.select("row_no", "text").join(wanted, "row_no", "left_semi").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()

        def weighed(text: str) -> tuple[np.ndarray, np.ndarray]:
            found, repeats = shingles(text, hashes)
            return found, weigh(found, repeats, weights.value)

        for batch in lean(batches):
            last, of_last, similar = None, None, []
            for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"]):
                if a != last:
                    last, of_last = a, weighed(text_a)
                of_b = weighed(text_b)
                similar.append(weighted_jaccard(of_last, of_b) >= SIMILAR or plain_jaccard(of_last[0], of_b[0]) >= SIMILAR)
            yield batch.loc[similar, ["a", "b"]]

    joined = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return joined.select("a", "b", "text_a", "text_b").mapInPandas(judge, "a bigint, b bigint")


def group_rows(rows: DataFrame, folder: str) -> DataFrame:
    """``row_no`` and ``group_no`` of every row of ``row_no`` and ``text``.

    ``rows`` must give the same numbers each time it is read. ``folder`` is a
    new folder for tables in between.
    """
    spark = rows.sparkSession
    weights = spark.sparkContext.broadcast(class_weights(rows))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in lean(batches):
            signed = []
            for text in batch["text"]:
                found, repeats = shingles(text, hashes)
                weight = weigh(found, repeats, weights.value)
                keys = band_keys(sample(found, weight)) if len(found) else np.empty(0, np.int64)
                signed.append((keys, float(weight.sum()), len(found), sketch(found, weight)))
            values = dict(zip(("bands", "mass", "kinds", "sketch"), map(list, zip(*signed))))
            yield pd.DataFrame({"row_no": batch["row_no"], "h1": batch["h1"], "h2": batch["h2"]} | values)

    # Two hashes of 64 bits tell texts apart.
    text = F.coalesce("text", F.lit(""))
    hashed = rows.select("row_no", text.alias("text"), F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"))
    schema = "row_no bigint, h1 bigint, h2 bigint, bands array<bigint>, mass double, kinds bigint, sketch array<bigint>"
    hashed.mapInPandas(sign, schema).write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    firsts = signed.groupBy("h1", "h2").agg(F.min("row_no").alias("text_no"))
    signed.select("row_no", "h1", "h2").join(firsts, ["h1", "h2"]).select("row_no", "text_no").write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")
    distinct = signed.join(copies.where("row_no = text_no").select("row_no"), "row_no", "left_semi").withColumnRenamed("row_no", "text_no")
    bands = distinct.select("text_no", F.explode("bands").alias("band"))
    sketches = distinct.select("text_no", "mass", "kinds", "sketch")
    similar = _verified(_candidates(bands, sketches), rows, weights, f"{folder}/near-hubs")
    roots = components(similar).select(F.col("node").alias("text_no"), "root")
    links = _verified(_apart(bands, sketches, roots), rows, weights, f"{folder}/apart")
    for side in ("a", "b"):
        root = roots.select(F.col("text_no").alias(side), "root")
        links = links.join(root, side, "left").withColumn(side, F.coalesce("root", side)).drop("root")
    joined = components(links.select("a", "b")).select(F.col("node").alias("group_no"), F.col("root").alias("joined"))
    grouped = copies.join(roots, "text_no", "left").select("row_no", F.coalesce("root", "text_no").alias("group_no"))
    return grouped.join(joined, "group_no", "left").select("row_no", F.coalesce("joined", "group_no").alias("group_no"))


def _numbered(docs: DataFrame, folder: str) -> DataFrame:
    """The rows of a table with numbers, which hold because they are written."""
    docs.select(F.monotonically_increasing_id().alias("row_no"), whole_row()).write.parquet(f"{folder}/rows")
    return docs.sparkSession.read.parquet(f"{folder}/rows")


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every group, the first by place, with all its columns."""
    folder = fresh_work_dir(docs.sparkSession, "near-duplicates")
    rows = _numbered(docs, folder)
    groups = group_rows(rows.select("row_no", "row.text"), folder)
    dropped = groups.where("row_no <> group_no").select("row_no")
    return rows.join(dropped, "row_no", "left_anti").select("row.*")


def groups_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id`` of every document and ``class_id``, the least id in its group."""
    folder = fresh_work_dir(spark, "near-duplicates")
    rows = _numbered(read_table(spark, tables_dir, "documents").select("doc_id", "text"), folder)
    groups = group_rows(rows.select("row_no", "row.text"), folder)
    named = rows.select("row_no", "row.doc_id").join(groups, "row_no")
    least = named.groupBy("group_no").agg(F.min("doc_id").alias("class_id"))
    return named.join(least, "group_no").select("doc_id", "class_id")
