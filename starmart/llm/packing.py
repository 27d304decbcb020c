"""Packing: documents cut and laid into training sequences of balanced cost.

A piece of ``n`` tokens costs ``linear * n + quadratic * n**2``: the layers
that treat tokens one by one, and attention within the piece.  Pieces go in
descending order of cost to the cheapest sequence that still has room.

Sequences are planned so that every one of them is filled to the last token:
as many full ones as the tokens allow, and the rest in sequences whose lengths
are powers of two, which trainers run without padding.  Documents are cut where
no sequence has room for a whole piece.  Each task packs its own documents, a
few megabytes of text at a time, so nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tokenizer import ENCODE_BYTES, encoder, with_end
from starmart.llm.words import passes

# Cost of attention per token pair relative to the cost of a token in the other
# layers: at 4096 tokens attention costs about a third of them.
LINEAR, QUADRATIC = 1.0, 1.0 / 12288

SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def plan_sequences(total: int, capacity: int) -> np.ndarray:
    """Lengths of the sequences that hold ``total`` tokens without padding."""
    full, rest = divmod(total, capacity)
    return np.array([capacity] * full + [1 << k for k in reversed(range(capacity.bit_length())) if rest >> k & 1], np.int64)


def assign(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of documents of these ``lengths`` and the sequences that hold them.

    Returns the sequences' lengths and one row per piece: document, start in
    it, length, sequence, offset there.
    """
    room = plan_sequences(int(lengths.sum()), capacity)
    sizes, cost, pieces = room.copy(), np.zeros(len(room)), []

    def place(doc: int, start: int, n: int, at: int) -> None:
        pieces.append((doc, start, n, at, sizes[at] - room[at]))
        room[at] -= n
        cost[at] += LINEAR * n + QUADRATIC * n * n

    # A document too long for one sequence is cut into even parts, for a part that fills a sequence costs the most.
    rest = []
    for doc, n in enumerate(lengths.tolist()):
        cuts = [n * k // -(-n // capacity) for k in range(-(-n // capacity) + 1)] if n else [0]
        rest += [(end - start, doc, start) for start, end in zip(cuts, cuts[1:])]
    # The cost grows with the length, so longest first is dearest first.
    for n, doc, start in sorted(rest, key=lambda x: (-x[0], *x[1:])):
        while n:
            fits = np.flatnonzero(room >= n)
            at = fits[cost[fits].argmin()] if len(fits) else room.argmax()
            part = min(n, int(room[at]))
            place(doc, start, part, at)
            n, start = n - part, start + part
    return sizes, np.array(pieces, np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens, a power of two.

    One row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers),
    ``doc_tokens`` (with the end id), ``sequence_id`` and ``offset`` in the
    sequence; ``with_ids`` adds the ids themselves.  A null or empty text
    has its end id alone.  Repeated rows are packed each; other columns are
    ignored; an empty table gives no rows.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in passes(batch, size=ENCODE_BYTES):
                ids, bounds = with_end(*encoder(vocabulary).encode(part["text"]), end_id)
                ids = ids.astype("<u4")
                sizes, pieces = assign(np.diff(bounds), capacity)
                doc, start, length, sequence, offset = pieces.T
                begin = bounds[doc] + start
                own = [ids[a:b] for a, b in zip(begin, begin + length)]
                columns = {
                    "doc_id": part["doc_id"].take(pa.array(doc)),
                    "start": pa.array(start),
                    "length": pa.array(length),
                    "ids_crc32": pa.array([zlib.crc32(x) for x in own], pa.int64()),
                    "doc_tokens": pa.array(np.diff(bounds)[doc]),
                    "sequence_id": pa.array(sequences + sequence),
                    "offset": pa.array(offset),
                }
                if with_ids:
                    columns["ids"] = pa.array([x.astype(np.int32) for x in own], pa.list_(pa.int32()))
                sequences += len(sizes)
                yield pa.RecordBatch.from_pydict(columns)

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return given.mapInArrow(run, SCHEMA + (", ids array<int>" if with_ids else ""))
