"""The best documents for every item of a query set, exactly.

Documents and items are vectors over the items' terms, and a score is their
product. Both sides are put into hierarchies whose nodes hold the maximum of
each coordinate, so the product of two nodes bounds the scores of all pairs
below them. A pair of nodes is dropped when its bound stays below the weakest
k-th score of its items; that never loses a result.

1. One pass over the documents keeps their length and the terms that pass a
   filter of the items' terms, with their counts.
2. Document frequencies and lengths give the weights.
3. For every block of items, each task searches its documents and returns the
   best ones per item; the best of these are the result.

A missing or empty text has no terms and is never found; an item without terms
finds nothing. Documents that repeat appear as often as they occur. Items are
told apart by id: texts with the same id count as one item, and those without an
id are ignored, as are documents without one. Empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskflow.llm.decontamination import words_in
from deskflow.llm.words import WordHashes
from deskflow.session import fresh_work_dir
from deskflow.sources.tables import read_table

BEST = 50
# Items searched in one pass over the documents; the driver and every task hold
# the terms of one block.
ITEMS_AT_ONCE = 1_000
# Places of the term filter: 4 MB, whatever the items.
FILTER_BITS = 22
# Numbers in the table of documents by terms that a task holds at once.
CELLS = 4_000_000
# Documents and items below a lowest node, and nodes below a higher one.
DOC_LEAF, ITEM_LEAF = 16, 8
NODES_PER_PARENT = 8
# Doubles add whole numbers below this exactly.
_EXACT = 2.0**53


def _place(terms: np.ndarray) -> np.ndarray:
    return (terms.view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id`` and ``term``, the hash of each different term of its text."""
    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found = [np.unique(hashes.of(words_in(text))).view(np.int64) for text in batch["text"]]
            yield pd.DataFrame({"item_id": np.repeat(batch["item_id"].to_numpy(), [len(f) for f in found]),
                                "term": np.concatenate([np.empty(0, np.int64), *found])})

    kind = items.schema["item_id"].dataType.simpleString()
    return items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").mapInPandas(
        terms, f"item_id {kind}, term bigint").distinct()


def _filter_of(terms: DataFrame) -> np.ndarray:
    """Marks the places of all terms; the driver gets one number per place at most."""
    places = terms.select(F.shiftrightunsigned("term", 64 - FILTER_BITS).alias("place")).distinct().toPandas()
    marked = np.zeros(1 << FILTER_BITS, bool)
    marked[places["place"].to_numpy(np.int64)] = True
    return marked


def _described(docs: DataFrame, marked: np.ndarray) -> DataFrame:
    """Each document's length in terms, and the marked terms with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(marked)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            words = [hashes.of(words_in(text)) for text in batch["text"]]
            found = [np.unique(w[shared.value[_place(w)]], return_counts=True) for w in words]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": [len(w) for w in words],
                                "terms": [t.view(np.int64) for t, _ in found], "counts": [c for _, c in found]})

    return docs.where("text IS NOT NULL").select("doc_id", "text").mapInPandas(
        describe, "doc_id bigint, n bigint, terms array<bigint>, counts array<bigint>").where("n > 0")


class ItemNode(NamedTuple):
    """A node over items: its terms, whose weights are its maxima, and either
    nodes below it or the places of its items."""
    terms: np.ndarray
    children: list["ItemNode"]
    items: np.ndarray


class Items(NamedTuple):
    """A block of items: all their terms in order, these terms' weights, the
    terms of each item, and the hierarchy."""
    terms: np.ndarray
    weights: np.ndarray
    ids: np.ndarray
    of_item: list[np.ndarray]
    root: ItemNode


def build_items(rows: pd.DataFrame) -> Items:
    """The hierarchy over a block of items (``item_id``, ``term``, ``weight``).

    Items with the same heaviest terms are put side by side, which keeps the
    maxima of their nodes low.
    """
    terms, column = np.unique(rows["term"].to_numpy(np.int64), return_inverse=True)
    ids, row = np.unique(rows["item_id"].to_numpy(), return_inverse=True)
    weights = np.zeros(len(terms))
    weights[column] = rows["weight"]
    of_item = np.split(column[np.argsort(row, kind="stable")], np.cumsum(np.bincount(row))[:-1])
    order = sorted(range(len(ids)), key=lambda i: sorted(zip(-weights[of_item[i]], of_item[i]))[:4])
    nodes = [ItemNode(np.unique(np.concatenate([of_item[i] for i in order[at:at + ITEM_LEAF]])), [],
                      np.array(order[at:at + ITEM_LEAF])) for at in range(0, len(order), ITEM_LEAF)]
    while len(nodes) > 1:
        groups = [nodes[at:at + NODES_PER_PARENT] for at in range(0, len(nodes), NODES_PER_PARENT)]
        nodes = [ItemNode(np.unique(np.concatenate([n.terms for n in group])), group,
                          np.concatenate([n.items for n in group])) for group in groups]
    return Items(terms, weights, ids, of_item, nodes[0])


class Finder:
    """Keeps the best documents of every item while batches of documents pass."""

    def __init__(self, items: Items, best: int):
        self.items = items
        self.scores = np.zeros((len(items.ids), best))
        self.docs = np.full((len(items.ids), best), np.iinfo(np.int64).max)
        # An item with some hundred thousand terms needs numbers beyond doubles.
        largest = max(items.weights[t].sum() for t in items.of_item) * 1e6
        self.number = np.float64 if largest < _EXACT else np.longdouble

    def add(self, doc_ids: np.ndarray, impacts: np.ndarray) -> None:
        """Search documents, given by their impact (rows: terms) per document."""
        # Most impacts are 0, and only the others can raise a maximum.
        term, doc = np.nonzero(impacts)
        impact = impacts[term, doc]
        # Documents with the same strongest term are put side by side.
        strength = impact * self.items.weights[term]
        most = np.zeros(len(doc_ids))
        np.maximum.at(most, doc, strength)
        is_strongest = strength == most[doc]
        strongest = np.zeros(len(doc_ids), np.int64)
        strongest[doc[is_strongest]] = term[is_strongest]
        self.doc_ids, self.order = doc_ids, np.argsort(strongest, kind="stable")
        node = np.argsort(self.order)[doc]
        # The lowest level stays as it came; ``order`` tells where its documents are.
        self.levels = [impacts]
        for size in (DOC_LEAF, NODES_PER_PARENT):
            node = node // size
            maxima = np.zeros((len(impacts), -(-self.levels[-1].shape[1] // size)))
            np.maximum.at(maxima, (term, node), impact)
            self.levels.append(maxima)
        self._descend(self.items.root, 2, np.arange(self.levels[2].shape[1]))

    def _descend(self, node: ItemNode, level: int, columns: np.ndarray) -> None:
        """Compare a node of items with nodes of documents and what lies below both."""
        weakest = max(1, self.scores[node.items, -1].min())
        while len(columns) and level:
            bounds = self.items.weights[node.terms] @ self.levels[level][np.ix_(node.terms, columns)]
            columns = columns[bounds >= weakest]
            size = NODES_PER_PARENT if level == 2 else DOC_LEAF
            level -= 1
            columns = (columns[:, None] * size + np.arange(size)).ravel()
            columns = columns[columns < self.levels[level].shape[1]]
            if node.children and level:
                break
        if node.children:
            for child in node.children if len(columns) else ():
                self._descend(child, level, columns)
        elif len(columns):
            self._score(node, columns)

    def _score(self, node: ItemNode, columns: np.ndarray) -> None:
        docs = self.order[columns]
        for item in node.items:
            terms = self.items.of_item[item]
            # Whole rows first: they lie together in memory, single columns don't.
            impacts = self.levels[0][terms][:, docs].astype(self.number, copy=False)
            scores = self.items.weights[terms].astype(self.number) @ impacts
            better = np.flatnonzero(scores >= max(1, self.scores[item, -1]))
            if len(better):
                scores = np.concatenate([self.scores[item], scores[better]])
                found = np.concatenate([self.docs[item], self.doc_ids[docs[better]]])
                first = np.lexsort((found, -scores))[:self.scores.shape[1]]
                self.scores[item], self.docs[item] = scores[first], found[first]

    def found(self) -> pd.DataFrame:
        item, place = np.nonzero(self.scores)
        return pd.DataFrame({"item_id": self.items.ids[item], "doc_id": self.docs[item, place],
                             "score": self.scores[item, place].astype(np.int64)})


def _search(described: DataFrame, items: Items, n_docs: int, n_terms: int, best: int, kind: str) -> DataFrame:
    """The best documents of every task's share of the documents."""
    shared = described.sparkSession.sparkContext.broadcast(items)
    at_once = max(DOC_LEAF, CELLS // len(items.terms))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = Finder(shared.value, best)
        known = shared.value.terms
        for batch in batches:
            for start in range(0, len(batch), at_once):
                part = batch.iloc[start:start + at_once]
                terms = np.concatenate(part["terms"].to_list())
                counts = np.concatenate(part["counts"].to_list()).astype(np.int64)
                doc = np.repeat(np.arange(len(part)), part["terms"].map(len))
                at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                hit = known[at] == terms
                length = 50 + np.array([50 * int(n) * n_docs // n_terms for n in part["n"]])
                counts = counts[hit]
                impacts = np.zeros((len(known), len(part)))
                impacts[at[hit], doc[hit]] = 1_000_000_000 * counts // (1_000 * counts + 20 * length[doc[hit]])
                finder.add(part["doc_id"].to_numpy(np.int64), impacts)
        yield finder.found()

    return described.mapInPandas(search, f"item_id {kind}, doc_id bigint, score bigint")


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of each item's ``best``
    documents with a score above 0; equal scores go by ``doc_id``.

    A term weighs more the fewer documents hold it, and counts for less in
    documents that are long or repeat it often.
    """
    spark = docs.sparkSession
    folder = fresh_work_dir(spark, "search")
    item_terms(items).write.parquet(f"{folder}/items")
    asked = spark.read.parquet(f"{folder}/items")
    _described(docs.where("doc_id IS NOT NULL"), _filter_of(asked)).write.parquet(f"{folder}/documents")
    described = spark.read.parquet(f"{folder}/documents")
    n_docs, n_terms = described.agg(F.count(F.lit(1)), F.sum("n")).first()
    holding = described.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    asked.join(holding, "term").select("item_id", "term", weight.alias("weight")).write.parquet(f"{folder}/weights")
    weighted = spark.read.parquet(f"{folder}/weights").where("weight > 0")

    kind = items.schema["item_id"].dataType.simpleString()
    blocks = -(-weighted.select("item_id").distinct().count() // ITEMS_AT_ONCE)
    found = []
    for block in range(blocks):
        rows = weighted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toPandas()
        if len(rows):
            _search(described, build_items(rows), n_docs, n_terms, best, kind).write.parquet(f"{folder}/found/block={block}")
            found.append(f"{folder}/found/block={block}")
    schema = f"item_id {kind}, doc_id bigint, score bigint"
    all_found = spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return all_found.withColumn("rank", place).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents nearest to every benchmark item."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
