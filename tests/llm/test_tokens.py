"""Token counts, packed sequences and token files against the tokenizers library."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starmart.llm.packing import assign, pack_documents
from starmart.llm.token_counts import count_tokens
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.tokenizer import TextEncoder

PARTS = ["a", "The", "word", " ", " ", "  ", "\n", "\n\n", "\t", "é", "́", "　", " ", "'s", "12", ".", "!!", "<|endoftext|>", "\x85", "\x01", "Σ", "漢", "🙂", "\r\n"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts(n: int) -> list[str | None]:
    rng = random.Random(8)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(n)]
    return [None, "", "long words " * 9000, *texts, *texts[:20]]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(name):
    texts = made_up_texts(20_000)
    own, library = TextEncoder(vocabulary(name)), Tokenizer.from_file(vocabulary(name))
    for part in (texts[:9000], texts[9000:]):
        ids, bounds = own.encode(pa.array(part))
        expected = [e.ids for e in library.encode_batch([t or "" for t in part], add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == expected
        assert own.lengths(pa.array(part)).tolist() == [len(x) for x in expected]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 401, t, "x") for i, t in enumerate(made_up_texts(300))]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def expected_ids(docs, name: str) -> dict[int, list[int]]:
    library = Tokenizer.from_file(vocabulary(name))
    return {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_counts(docs):
    ids = expected_ids(docs, "word_bpe_49k.json")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, vocabulary("word_bpe_49k.json")).collect()}
    assert found == {d: (len(texts[d].encode()), len(x)) for d, x in ids.items()}


def test_packed_pieces_hold_every_token_once(docs):
    ids = {d: [*x, 2] for d, x in expected_ids(docs, "word_bpe_49k.json").items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, vocabulary("word_bpe_49k.json"), 256, 2, with_ids=True).collect():
        assert r.ids == ids[r.doc_id][r.start : r.start + r.length] and r.ids_crc32 == checksum(r.ids)
        assert r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == ids.keys()
    for parts, total in [*((pieces[d], len(ids[d])) for d in ids), *((s, None) for s in sequences.values())]:
        end = 0
        for start, length in sorted(parts):
            assert start == end and length > 0
            end += length
        assert end == total if total else end in {1 << k for k in range(9)}


def test_sequences_cost_about_the_same():
    lengths = np.random.default_rng(1).lognormal(5.5, 1, 4000).astype(np.int64) + 1
    sizes, pieces = assign(lengths, 4096)
    cost = np.bincount(pieces[:, 3], pieces[:, 2] + pieces[:, 2] ** 2 / 12288)[sizes == 4096]
    assert cost.std() < 0.05 * cost.mean()


def test_files_come_back_in_order(spark, docs, tmp_path):
    ids = {d: [*x, 2] for d, x in expected_ids(docs, "byte_bpe_50k.json").items()}
    shards = write_token_files(docs, vocabulary("byte_bpe_50k.json"), str(tmp_path), 2)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(shards, str(tmp_path)).collect()}
    start, expected = 0, {}
    for d in sorted(ids):
        expected[d] = (start, len(ids[d]), checksum(ids[d]))
        start += len(ids[d])
    assert found == expected


def test_odd_tables(spark, tmp_path):
    path = vocabulary("byte_bpe_50k.json")
    none = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(none, path).count() == pack_documents(none, path).count() == 0
    assert read_token_files(write_token_files(none, path, str(tmp_path / "a")), str(tmp_path / "a")).count() == 0
    twice = spark.createDataFrame([(None, "b"), (1, "a"), (1, "a")], "doc_id long, text string")
    shards = write_token_files(twice, path, str(tmp_path / "b"), 2)
    found = sorted((r.start, r.doc_id, r.n_tokens) for r in read_token_files(shards, str(tmp_path / "b")).collect())
    assert found == [(0, None, 2), (2, 1, 2), (4, 1, 2)]


def test_memory_of_encoding_is_bounded_by_slices():
    # Made-up words; before slices, memory grew with the texts given at a time.
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(500)]
    texts = pa.array([" ".join(rng.choices(words, k=1000)) for _ in range(900)])
    own = TextEncoder(vocabulary("word_bpe_49k.json"))
    own.encode(texts.slice(0, 100))
    tracemalloc.start()
    own.encode(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 7 * texts.nbytes
