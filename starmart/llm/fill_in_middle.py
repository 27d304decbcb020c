"""Fill-in-the-middle examples: texts rearranged so that a model learns to write what is missing.

A text is cut into prefix, middle and suffix.  Marks are inserted at the cuts,
and the marked blocks change places within one bytearray: two neighbouring
blocks are exchanged by reversing each and then both together.  The same
exchange with the blocks' new lengths undoes it, so every text can be restored
from its example.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.llm.words import passes, text_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)

_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = True


def _reverse(block: np.ndarray) -> None:
    half = len(block) // 2
    if half:
        left = block[:half].copy()
        block[:half] = block[-half:][::-1]
        block[-half:] = left[::-1]


def exchange(text: bytearray, start: int, cut: int, end: int) -> None:
    """Swap the neighbouring blocks start:cut and cut:end in place."""
    view = np.frombuffer(text, np.uint8)
    _reverse(view[start:cut])
    _reverse(view[cut:end])
    _reverse(view[start:end])


def arrange(text: bytes, first: int, second: int, form: str) -> bytearray:
    """The example made of ``text`` cut at two byte positions; ``form`` is psm or spm."""
    out = bytearray(text)
    # From the back, so that the cuts before stay where they are.
    out[second:second] = SUFFIX
    out[first:first] = MIDDLE
    out[:0] = PREFIX
    middle, suffix = first + MARK, second + 2 * MARK
    if form == "psm":
        exchange(out, middle, suffix, len(out))
    else:
        exchange(out, 0, suffix, len(out))
    return out


def restore(example: bytes, form: str) -> bytearray:
    """The text from which ``arrange`` made the example."""
    out = bytearray(example)
    if form == "psm":
        suffix = out.find(SUFFIX)
        middle = out.find(MIDDLE, suffix)
        exchange(out, suffix, middle, len(out))
        middle, suffix = suffix, suffix + len(out) - middle
    else:
        prefix = out.find(PREFIX)
        middle = out.find(MIDDLE, prefix) - prefix
        exchange(out, 0, prefix, len(out))
        suffix = len(out) - prefix
    for mark in (suffix, middle, 0):
        del out[mark : mark + MARK]
    return out


def _units(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where units begin: runs of ASCII letters, and every other character by itself."""
    letters = _LETTERS[data]
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letters[1:] & letters[:-1])
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.flatnonzero(begins)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Turn every row of ``docs`` (``doc_id``, ``text``) into a training example.

    Cuts fall between units, which are runs of ASCII letters and single other
    characters.  They and the form depend on ``seed`` and ``doc_id`` alone, so
    a rerun gives the same examples, and repeated rows are treated alike.
    Returns ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.  The forms are:

    - psm: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle;
    - spm: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle;
    - plain: the text as it is, without lengths.  That is the lot of
      ``plain_percent`` of texts and of all that are null, empty or hold a mark.

    A row without an id is cut as if its id were empty.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in passes(batch)):
            data, bounds = text_bytes(part["text"])
            begins = _units(data, bounds)
            first = np.searchsorted(begins, bounds)
            n = np.diff(first)
            draws = np.stack([part[f"draw{k}"].to_numpy() for k in range(4)])
            cuts = np.sort(draws[:2] % (n + 1), axis=0)
            cuts = np.append(begins, len(data))[first[:-1] + cuts]
            # After its last unit a text ends, which may be before the next one begins.
            cuts = np.minimum(cuts, bounds[1:])
            marked = pc.fill_null(pc.match_substring_regex(part["text"], "<[PSM]>"), False).to_numpy(zero_copy_only=False)
            plain = (n == 0) | marked | (draws[2] % 100 >= 100 - plain_percent)
            form = np.where(plain, "plain", np.where(draws[3] % 100 < suffix_first_percent, "spm", "psm"))
            whole, output = data.tobytes(), []
            for kind, start, end, a, b in zip(form.tolist(), bounds.tolist(), bounds[1:].tolist(), *cuts.tolist()):
                text = whole[start:end]
                output.append(text if kind == "plain" else bytes(arrange(text, a - start, b - start, kind)))
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            length = lambda a, b: pa.array(characters[b] - characters[a], mask=plain)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": part["doc_id"],
                    "n": pa.array(n),
                    "form": pa.array(form.tolist(), pa.string()),
                    "prefix_chars": length(bounds[:-1], cuts[0]),
                    "middle_chars": length(cuts[0], cuts[1]),
                    "output": pa.array(output, pa.string()),
                }
            )

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *draws)
    return given.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(examples: DataFrame) -> DataFrame:
    """Add to ``examples`` (``form``, ``output`` and any other columns) the column ``restored``, each one's text.

    A null text comes back as an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in passes(batch, "output")):
            pairs = zip(part["form"].to_pylist(), part["output"].cast(pa.binary()).to_pylist())
            texts = [example if form == "plain" else bytes(restore(example, form)) for form, example in pairs]
            yield part.append_column("restored", pa.array(texts, pa.string()))

    return examples.mapInArrow(run, StructType([*examples.schema, StructField("restored", StringType())]))
