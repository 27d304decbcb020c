"""Token files: a corpus as flat unsigned integers with 64-bit document offsets.

A corpus is a folder of shards in ascending document order.  Shard ``NAME`` has
three little-endian files that readers map into memory:

* ``NAME.ids``: the token ids end to end, unsigned 16-bit where the vocabulary
  allows it, else 32-bit;
* ``NAME.offsets``: one more 64-bit number than there are documents, the place
  of each document's first id in the shard, then the end;
* ``NAME.docs``: the 64-bit document ids.

The manifest, a DataFrame with one row per shard, names the files that count
and gives each shard's base: the number of ids in all shards before it.  Each
attempt of a task writes files of its own, so a lost executor or a repeated
task leaves the manifest right.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.files import open_folder
from starmart.llm.tokenizer import ENCODE_BYTES, encoder, with_end
from starmart.llm.words import passes
from starmart.session import reliable_checkpoint

# Stands for a null document id in ``NAME.docs``.
NO_ID = -(1 << 63)


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int | None = None) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into shards under ``folder``; return the manifest.

    ``folder`` is a path or address that all workers reach.  ``end_id`` is
    appended to every document.  Null texts are empty, rows without an id come
    first, and rows that share an id lie side by side in the order of their
    texts.  An empty input gives an empty manifest.

    Manifest: ``shard`` int, ``name`` string, ``width`` int (bytes per id),
    ``n_docs``, ``n_ids`` and ``base`` long.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        shard = TaskContext.get().partitionId()
        name = f"part-{shard:06d}-{uuid.uuid4().hex[:12]}"
        width = 2 if encoder(vocabulary).library.get_vocab_size() <= 1 << 16 and (end_id or 0) < 1 << 16 else 4
        n_docs = n_ids = 0
        out: list = []
        for batch in batches:
            for part in passes(batch, size=ENCODE_BYTES):
                if not out:
                    files.create_dir(path)
                    out = [files.open_output_stream(f"{path}/{name}.{kind}") for kind in ("ids", "offsets", "docs")]
                    out[1].write(np.zeros(1, "<i8").tobytes())
                ids, bounds = encoder(vocabulary).encode(part["text"])
                if end_id is not None:
                    ids, bounds = with_end(ids, bounds, end_id)
                out[0].write(ids.astype(f"<u{width}").tobytes())
                out[1].write((bounds[1:] + n_ids).astype("<i8").tobytes())
                out[2].write(pc.fill_null(part["doc_id"], NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                n_docs, n_ids = n_docs + len(part), n_ids + len(ids)
        for stream in out:
            stream.close()
        if n_docs:
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, "name": name, "width": width, "n_docs": n_docs, "n_ids": n_ids}],
                pa.schema([("shard", pa.int32()), ("name", pa.string()), ("width", pa.int32()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]),
            )

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    shards = reliable_checkpoint(ordered.mapInArrow(run, "shard int, name string, width int, n_docs long, n_ids long"))
    # One row per shard, so a running sum in a single task stays small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per document, from the files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it in the whole corpus;
    ``ids_crc32`` is the checksum of its ids as little-endian 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):

            def mapped(kind: str, dtype: str) -> np.ndarray:
                with files.open_input_file(f"{path}/{shard['name']}.{kind}") as source:
                    return np.frombuffer(source.read_buffer(), dtype)

            offsets, docs = mapped("offsets", "<i8"), mapped("docs", "<i8")
            ids = mapped("ids", f"<u{shard['width']}")
            for at in range(0, len(docs), 10_000):
                ends = offsets[at : at + 10_001]
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(ends[:-1], ends[1:])]
                some = docs[at : at + 10_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some, mask=some == NO_ID), pa.array(ends[:-1] + shard["base"]), pa.array(np.diff(ends)), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = manifest.repartition(max(1, manifest.count()))
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
