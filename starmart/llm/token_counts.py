"""Token counts: how many tokens each document has in a given vocabulary.

Only lengths leave the Python workers.  Work is cut by bytes of text, not by
rows, so a batch of long documents costs as much as one of short ones, and
texts of any length are split where the tokenizer cannot tell (``tokenizer``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tokenizer import ENCODE_BYTES, encoder
from starmart.llm.words import passes


def count_tokens(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``vocabulary`` is a tokenizers file that every worker can read.  A null or
    empty text has 0 bytes and 0 tokens; repeated rows and null ids are kept;
    other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in passes(batch, size=ENCODE_BYTES):
                sizes = pc.fill_null(pc.binary_length(part["text"]), 0).cast(pa.int64())
                lengths = encoder(vocabulary).lengths(part["text"]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([part["id"], sizes, pa.array(lengths)], ["id", "n_bytes", "n_tokens"])

    given = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    counted = given.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_column)
