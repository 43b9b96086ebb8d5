"""Token ids of a corpus in compact files, and reading them back.

The files form a folder with two Parquet tables:

- ``codes``: ``id`` and ``length`` of its code in bits; canonical Huffman codes
  follow from these.
- ``blocks``: one block a document in ascending order of ``place``, which is
  the ``doc_id`` or a column that the caller names, with ``shard`` (files of
  lower shards hold lower places), ``n_tokens``, ``payload`` (the coded ids) and
  ``checkpoints`` (bit offsets of every 512th id). A block can be read without
  any other.

A missing or empty text has only the end id. Repeated rows are written each
time they occur. An empty table gives empty files. Other columns are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deskflow.llm.batches import small_parts
from deskflow.llm.huffman import Codebook, code_lengths
from deskflow.llm.tokens import encoded_parts
from deskflow.session import fresh_work_dir
from deskflow.sources.paths import remove_path
from deskflow.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
# Longest code. Ids seen once in billions would otherwise get very long ones.
LONGEST_CODE = 18


def smallest_type(tokenizer: str, end_id: int = END_ID) -> str:
    """Type of the shortest numbers that hold all ids: 16 bits for most vocabularies."""
    return np.min_scalar_type(max(end_id, *Tokenizer.from_file(tokenizer).get_vocab().values())).newbyteorder("<").str


def encode_texts(docs: DataFrame, tokenizer: str, end_id: int = END_ID, order: str = "doc_id", kind: str = "<u4") -> DataFrame:
    """``place`` (the column ``order``), ``doc_id`` and ``ids``, each text's ids
    and the end id as numbers of type ``kind``."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in encoded_parts(batches, tokenizer):
            ids = pa.array([np.append(x, np.uint32(end_id)).astype(kind).tobytes() for x in found], pa.binary())
            yield pa.RecordBatch.from_arrays([part["place"], part["doc_id"], ids], ["place", "doc_id", "ids"])

    placed = docs.select(F.col(order).cast("bigint").alias("place"), "doc_id", "text")
    return placed.mapInArrow(encode, "place bigint, doc_id bigint, ids binary")


def _codes_of(encoded: DataFrame, kind: str) -> pd.DataFrame:
    """Code lengths from the counts of all ids; one row for each id that occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for part in small_parts(batches):
            own = np.bincount(np.frombuffer(b"".join(part["ids"].to_pylist()), kind))
            if len(own) > len(total):
                total = np.pad(total, (0, len(own) - len(total)))
            total[:len(own)] += own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": seen, "n": total[seen]})

    counts = encoded.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    found = counts.toPandas().sort_values("id")
    found["length"] = code_lengths(found["n"].to_numpy(np.int64), LONGEST_CODE)
    return found[["id", "length"]]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, order: str = "doc_id") -> None:
    """Encode all texts and write them to a new folder, sorted by the whole
    numbers in the column ``order``."""
    spark = docs.sparkSession
    encoded_path = fresh_work_dir(spark, "token-ids")
    kind = smallest_type(tokenizer, end_id)
    encode_texts(docs, tokenizer, end_id, order, kind).write.option("compression", "zstd").parquet(encoded_path)
    encoded = spark.read.parquet(encoded_path)
    codes = _codes_of(encoded, kind)
    spark.createDataFrame(codes, "id bigint, length int").coalesce(1).write.parquet(f"{folder}/codes")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(codes["id"].to_numpy(), codes["length"].to_numpy())
        for part in small_parts(batches):
            ids = [np.frombuffer(x, kind) for x in part["ids"].to_pylist()]
            coded = [book.encode(x) for x in ids]
            yield pa.RecordBatch.from_pydict({
                "place": part["place"], "doc_id": part["doc_id"], "n_tokens": pa.array(map(len, ids), pa.int64()),
                "payload": pa.array([payload for payload, _ in coded], pa.binary()),
                "checkpoints": pa.array([marks for _, marks in coded], pa.list_(pa.int64()))})

    # Sorted before they are compressed: finding the ranges reads the places alone.
    ordered = encoded.repartitionByRange("place").sortWithinPartitions("place")
    blocks = ordered.mapInArrow(compress, "place bigint, doc_id bigint, n_tokens bigint, payload binary, checkpoints array<bigint>")
    blocks.select(F.spark_partition_id().alias("shard"), "*").write.parquet(f"{folder}/blocks")
    remove_path(spark, encoded_path)


def read_token_files(spark: SparkSession, folder: str, checksums: bool = False) -> DataFrame:
    """``shard``, ``place``, ``doc_id`` and ``ids`` (32-bit numbers) of every block.

    With ``checksums`` there are ``n_tokens`` and ``ids_crc32``, counted and
    computed from the ids, in place of the ids themselves.
    """
    codes = spark.read.parquet(f"{folder}/codes").toPandas()

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(codes["id"].to_numpy(), codes["length"].to_numpy())
        for part in small_parts(batches):
            marks = part["checkpoints"]
            starts = marks.offsets.to_numpy() - marks.offsets[0].as_py()
            marks = np.split(marks.flatten().to_numpy(), starts[1:-1])
            ids = [x.astype("<u4", copy=False) for x in book.decode(list(zip(part["payload"].to_pylist(), marks, part["n_tokens"].to_pylist())))]
            found = {"n_tokens": pa.array(map(len, ids), pa.int64()), "ids_crc32": pa.array(map(zlib.crc32, ids), pa.int64())} \
                if checksums else {"ids": pa.array([x.tobytes() for x in ids], pa.binary())}
            yield pa.RecordBatch.from_pydict({name: part[name] for name in ("shard", "place", "doc_id")} | found)

    result = "n_tokens bigint, ids_crc32 bigint" if checksums else "ids binary"
    return spark.read.parquet(f"{folder}/blocks").mapInArrow(expand, f"shard int, place bigint, doc_id bigint, {result}")


def block_index(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    the checksum of its ids, of all blocks in a folder of token files."""
    # The ids are checked where they are decoded: a second Python step would
    # need a second worker beside each task.
    rows = read_token_files(spark, folder, checksums=True)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One small row a shard is lined up in one place, documents only within shards.
    shards = spark.read.parquet(f"{folder}/blocks").groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before.orderBy("shard")), F.lit(0)).alias("shard_start"))
    within = before.partitionBy("shard").orderBy("place", "doc_id", "n_tokens", "ids_crc32")
    placed = rows.withColumn("in_shard", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(shards, "shard")
    return placed.select("doc_id", (F.col("shard_start") + F.col("in_shard")).alias("start"), "n_tokens", "ids_crc32")


def index_of_written(docs: DataFrame, folder: str | None = None, tokenizer: str | None = None,
                     order: str = "doc_id") -> DataFrame:
    """Write the token files of ``docs`` and index them from the files."""
    spark = docs.sparkSession
    folder = folder or fresh_work_dir(spark, "token-files")
    write_token_files(docs, folder, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), order=order)
    return block_index(spark, folder)


def token_files_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and return the index read from them."""
    return index_of_written(read_table(spark, tables_dir, "documents"))
