from __future__ import annotations

import heapq
import os
import subprocess
import sys
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deskflow.llm import huffman, token_files, tokens
from deskflow.sources.tables import read_table
from rows import ODD_TEXTS, documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)


def huffman_cost(counts):
    heap, cost = list(map(int, counts)), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    return cost


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 10**6), min_size=2, max_size=60))
def test_code_lengths(counts):
    free = huffman.code_lengths(np.array(counts), 40)
    assert int((free * counts).sum()) == huffman_cost(counts)
    short = huffman.code_lengths(np.array(counts), 6)
    assert short.max() <= 6 and sum(2.0 ** -short) <= 1


@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(st.sampled_from([0, 1, 2, 7, 300, 70_000]), max_size=40), max_size=6), st.integers(1, 9), st.integers(5, 50))
def test_streams_come_back(streams, every, together):
    huffman.CHECKPOINT_IDS, huffman._IDS_AT_ONCE = every, every * together
    try:
        book = huffman.Codebook(np.array([0, 1, 2, 7, 300, 70_000]), huffman.code_lengths(np.array([9, 900, 5, 5, 1, 70]), 4))
        coded = [(*book.encode(np.array(s, np.uint32)), len(s)) for s in streams]
        assert [list(x) for x in book.decode(coded)] == streams
    finally:
        huffman.CHECKPOINT_IDS, huffman._IDS_AT_ONCE = 512, 1 << 20


def test_words_encode_like_texts():
    texts = [*ODD_TEXTS, "ΣΑΣ Σ x it's <|endoftext|> <|ENDOFTEXT|> É é y", "İ İ ﬁ 12 3.4'll"]
    own = Tokenizer.from_file(TOKENIZER)
    expected = [own.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [list(x) for x in tokens.WordEncoder(TOKENIZER).encode_all(texts)] == expected
    assert b"".join(tokens.pieces(b"ab cd  efg h", 3)) == b"ab cd  efg h"


def test_a_word_is_learned_once_whatever_mark_follows():
    encoder, own = tokens.WordEncoder(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    # Made-up words before every ASCII mark, and every letter up to U+052F before a comma.
    marks = [f"qomzav{m} élurk{m}{m}x" for m in map(chr, range(33, 127)) if not m.isalnum()]
    texts = [*marks, *(f"a{c}, {c}. {c}'s,'ll" for c in map(chr, range(0xA1, 0x530))), "İ, i\u0307, a<\u0338 a,\u0301"]
    assert [list(x) for x in encoder.encode_all(texts)] == [own.encode(t, add_special_tokens=False).ids for t in texts]
    assert [w for w in encoder._rows if w.startswith("qomzav")] == ["qomzav", "qomzav'"]


def test_ids_are_kept_in_few_bytes(spark):
    assert token_files.smallest_type(TOKENIZER) == "<u2" and token_files.smallest_type(TOKENIZER, 70_000) == "<u4"
    docs = documents(spark, ["the end"])
    for kind in ("<u2", "<u4"):
        ids = token_files.encode_texts(docs, TOKENIZER, kind=kind).first().ids
        assert list(np.frombuffer(ids, kind)) == [*Tokenizer.from_file(TOKENIZER).encode("the end").ids, token_files.END_ID]


def expected_index(texts):
    own, start, rows = Tokenizer.from_file(TOKENIZER), 0, []
    for key, text in sorted(texts.items()):
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, token_files.END_ID], "<u4")
        rows.append((key, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return rows


def test_files_give_back_every_text(spark):
    small = documents(spark, ODD_TEXTS, extra="1 AS ids").repartition(5)
    assert sorted(map(tuple, token_files.index_of_written(small).collect())) == expected_index(dict(enumerate(ODD_TEXTS)))
    assert token_files.index_of_written(small.where("false")).count() == 0
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    expected = expected_index({r.doc_id: r.text for r in docs.collect()})
    assert sorted(map(tuple, token_files.index_of_written(docs).collect())) == expected


def test_index_needs_one_python_worker_a_task(spark, scratch):
    token_files.write_token_files(documents(spark, ODD_TEXTS), scratch + "/files", TOKENIZER)
    plan = token_files.block_index(spark, scratch + "/files")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") + plan.count("MapInPandas") == 1
    ids = {r.doc_id: bytes(r.ids) for r in token_files.read_token_files(spark, scratch + "/files").collect()}
    index = token_files.block_index(spark, scratch + "/files").collect()
    assert {r.doc_id: (r.n_tokens, r.ids_crc32) for r in index} == {k: (len(x) // 4, zlib.crc32(x)) for k, x in ids.items()}
    assert len(index) == len(ODD_TEXTS)


LEFT_AFTER_ENCODING = r"""
import re, sys
import numpy as np, pyarrow as pa
from deskflow.llm import tokens

def held():
    return sum(map(int, re.findall(r"Pss_Anon:\s+(\d+)", open("/proc/self/smaps_rollup").read()))) / 1024

tokens.encoder_of(sys.argv[1])
before = held()
words = np.array([f"w{i:x}" for i in range(2000)])
def batches():
    for seed in range(2):
        picked = np.random.default_rng(seed).choice(words, (6000, 1500))
        yield pa.RecordBatch.from_pydict({"text": [" ".join(x) for x in picked]})
for _ in tokens.encoded_parts(batches(), sys.argv[1]):
    pass
del _
print(held() - before)
"""


def test_encoding_gives_its_memory_back():
    done = subprocess.run([sys.executable, "-c", LEFT_AFTER_ENCODING, TOKENIZER], capture_output=True, text=True, check=True,
                          env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert float(done.stdout) < 60
