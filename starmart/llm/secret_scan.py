"""Secrets in texts, also in what the texts hold in encoded form.

A text is the first layer.  Every layer is searched for secrets, then its
encoded stretches are replaced by what they stand for: percent and Unicode
escapes, base64, and compressed data.  Each kind of encoding gives a layer of
its own, which goes on the worklist.  The work ends when no layer has anything
left to unwrap that was not seen before; data that unpacks to itself thus ends
too.  Layers keep their surroundings, so a key in front of an encoded value
still tells that it is a secret, and each layer knows where its bytes came
from, so that whatever is found has a place in the text.
"""

from __future__ import annotations

import binascii
import bz2
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import passes, text_bytes

# Kind, pattern, the group that is measured, and its least length.  The patterns hold ASCII alone, so bytes do.
RULES = (
    ("assign", re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 12),
    ("access", re.compile(rb"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(rb"[0-9a-f]{16,}"), 0, 16),
)
KINDS = [kind for kind, *_ in RULES]

_ESCAPES = re.compile(
    rb"%(?P<byte>[0-9A-Fa-f]{2})|\\x(?P<hex>[0-9A-Fa-f]{2})"
    rb"|(?:\\u|%u)(?P<short>[0-9A-Fa-f]{4})|\\U(?P<long>[0-9A-Fa-f]{8})|\\u\{(?P<braced>[0-9A-Fa-f]{1,6})\}"
    rb"|&\#(?P<decimal>[0-9]{1,7});|&\#[xX](?P<entity>[0-9A-Fa-f]{1,6});"
)
# Full lines and what follows them, or sixteen characters and more.
_BASE64 = re.compile(rb"(?<![A-Za-z0-9+/_-])(?:(?:[A-Za-z0-9+/]{60,76}\r?\n)+[A-Za-z0-9+/]*|[A-Za-z0-9+/_-]{16,})={0,2}")
_URL_SAFE = bytes.maketrans(b"-_", b"+/")
# Marks by which gzip, zlib and bzip2 data begin.
_PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]1AY&SY")
_CONTROLS = bytes({*range(32)} - {*b"\t\n\r"}) + b"\x7f"
# Unpacked data is searched in pieces of about this size, cut at line ends, which no secret spans.
PIECE = 4 << 20


@dataclass
class Layer:
    """Bytes, and where each stretch of them came from in the layer below."""

    data: bytes
    below: Layer | None = None
    # Where stretches begin here; for each its range below and how many bytes
    # there make how many here: (1, 1) if copied, None if only the whole is known.
    begins: list[int] = field(default_factory=list)
    sources: list[tuple[int, int, tuple[int, int] | None]] = field(default_factory=list)

    def origin(self, start: int, end: int) -> tuple[int, int, bool]:
        """The range of the text behind start:end, and whether any of it was encoded."""
        layer, decoded = self, False
        while layer.below:
            first, last = (bisect_right(layer.begins, x) - 1 for x in (start, end - 1))
            decoded |= any(rate != (1, 1) for _, _, rate in layer.sources[first : last + 1])
            (low, _, rate), (base, high, last_rate) = layer.sources[first], layer.sources[last]
            start, end = start - layer.begins[first], end - layer.begins[last]
            start = low + start * rate[0] // rate[1] if rate else low
            end = min(high, base - -end * last_rate[0] // last_rate[1]) if last_rate else high
            layer = layer.below
        return start, end, decoded


def _unescape(found: re.Match[bytes]) -> bytes:
    if found["byte"] or found["hex"]:
        return bytes.fromhex((found["byte"] or found["hex"]).decode())
    code = int(found["decimal"]) if found["decimal"] else int(found[found.lastgroup], 16)
    return chr(code).encode("utf-8", "replace") if code < 0x110000 else found[0]


def _from_base64(found: re.Match[bytes]) -> bytes | None:
    """What the stretch stands for, if that is readable or compressed."""
    plain = b"".join(found[0].split()).rstrip(b"=").translate(_URL_SAFE)
    if len(plain) % 4 == 1:
        return None
    out = binascii.a2b_base64(plain + b"=" * (-len(plain) % 4))
    if _PACKED.match(out):
        return out
    try:
        out.decode()
    except UnicodeDecodeError:
        return None
    return None if out.translate(None, _CONTROLS) != out else out


def _replaced(layer: Layer, pattern: re.Pattern[bytes], decode: Callable[[re.Match[bytes]], bytes | None]) -> Iterator[Layer]:
    """The layer with every stretch that ``decode`` understands replaced, if there is any."""
    out, parts, done, size = Layer(b"", layer), [], 0, 0

    def add(data: bytes, start: int, end: int, rate: tuple[int, int] | None) -> None:
        nonlocal size
        if data:
            parts.append(data)
            out.begins.append(size)
            out.sources.append((start, end, rate))
            size += len(data)

    for found in pattern.finditer(layer.data):
        new = decode(found)
        if new is None or new == found[0]:
            continue
        add(layer.data[done : found.start()], done, found.start(), (1, 1))
        # Four characters of base64 make three bytes, if no line end lies between them.
        add(new, *found.span(), (4, 3) if pattern is _BASE64 and b"\n" not in found[0] else None)
        done = found.end()
    if done:
        add(layer.data[done:], done, len(layer.data), (1, 1))
        out.data = b"".join(parts)
        yield out


def _inflated(data: memoryview) -> Iterator[tuple[bytes, int]]:
    """What the compressed data at the start of ``data`` holds, bit by bit, and how many bytes that took."""
    unpacker, given = bz2.BZ2Decompressor() if data[:1] == b"B" else zlib.decompressobj(47), data
    while not unpacker.eof:
        try:
            new = unpacker.decompress(given, PIECE)
        except (OSError, zlib.error):
            return
        given = getattr(unpacker, "unconsumed_tail", b"")
        if not new and not given and not unpacker.eof:
            return
        yield new, len(data) - len(unpacker.unused_data)


def _unpacked(layer: Layer) -> Iterator[Layer]:
    """One layer for each piece of compressed data; the first has what stands before the data in its line."""
    at = 0
    while found := _PACKED.search(layer.data, at):
        start, at = found.start(), found.start() + 1
        data = memoryview(layer.data)[start:]
        taken = max((n for _, n in _inflated(data)), default=0)
        if not taken:
            continue
        at = start + taken
        line = layer.data.rfind(b"\n", 0, start) + 1
        before, held = layer.data[line:start], b""
        for new, _ in chain(_inflated(data), [(b"", 0)]):
            held += new
            cut = len(held) if not new else held.rfind(b"\n") + 1 if len(held) >= PIECE else 0
            if cut:
                copied = [(0, (line, start, (1, 1)))] if before else []
                begins, sources = zip(*copied, (len(before), (start, at, None)))
                yield Layer(before + held[:cut], layer, list(begins), list(sources))
                before, held = b"", held[cut:]


def _unwrapped(layer: Layer) -> Iterator[Layer]:
    yield from _replaced(layer, _ESCAPES, _unescape)
    yield from _replaced(layer, _BASE64, _from_base64)
    # A text is valid UTF-8, which compressed data is not.
    if layer.below:
        yield from _unpacked(layer)


def find_in_text(text: bytes) -> list[tuple[int, int, int, bool]]:
    """Secrets as (start, kind, end, decoded) in order, in bytes; ``kind`` is a place in KINDS."""
    found: dict[tuple[int, int, int], bool] = {}
    seen = set()
    # Layers are made when their turn comes, so that few are held at a time.
    todo = [iter([Layer(text)])]
    while todo:
        layer = next(todo[-1], None)
        if layer is None:
            todo.pop()
            continue
        key = blake2b(layer.data, digest_size=16).digest()
        if key in seen:
            continue
        seen.add(key)
        for kind, (_, pattern, group, least) in enumerate(RULES):
            for match in pattern.finditer(layer.data):
                if len(match[group]) >= least:
                    start, end, decoded = layer.origin(*match.span())
                    if decoded or not layer.below:
                        found.setdefault((start, kind, end), decoded)
        todo.append(_unwrapped(layer))
    return sorted(((*key, decoded) for key, decoded in found.items()), key=itemgetter(0, 1, 2))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Find the secrets in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``secrets``, an array ordered by place that holds for
    each secret its ``kind``, ``start`` and ``end`` (in characters, ``end`` not
    included) and ``decoded``, which is false if it stands in the text as it is.
    A secret that was encoded has the place of its encoded form; one from
    compressed data that of all this data.  The kinds are:

    - assign: a value of 12 characters or more after ``password``, ``token`` or the like;
    - access: a cloud access key id;
    - hex: 16 or more lower-case hexadecimal digits.

    Null and empty texts hold none.  Repeated rows are searched each, other
    columns are ignored, and an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in passes(batch)):
            data, bounds = text_bytes(part["text"])
            whole, rows = data.tobytes(), []
            for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
                found = find_in_text(whole[start:end])
                if found:
                    characters = np.append(0, np.cumsum((data[start:end] & 0xC0) != 0x80)).tolist()
                    found = [{"kind": KINDS[k], "start": characters[a], "end": characters[b], "decoded": d} for a, k, b, d in found]
                rows.append(found)
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("decoded", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(rows, kind)], ["doc_id", "secrets"])

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return given.mapInArrow(run, "doc_id long, secrets array<struct<kind: string, start: long, end: long, decoded: boolean>>")
