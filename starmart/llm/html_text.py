"""Main text of web pages: the best-scoring contiguous stretch of words and tags.

A page is a sequence of words, which score positive, and tags, which score
negative: little for tags usual in running text, much for those usual around
it.  Pages that mark their main text (``article`` or ``main``) serve as labelled
examples from which the tags' weights are learned.  One linear scan finds the
stretch with the greatest sum.  Elements that never hold running text, by their
name or by what their class, id or role calls them, give no words.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm.mapped import read_arrays, write_arrays
from starmart.llm.staging import staged
from starmart.llm.words import passes
from starmart.session import scratch_folder

# A comment, an element whose content is not text, or a tag; quoted values may hold ">".
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|noscript|template|svg|textarea|iframe)\b(?:"[^"]*"|'[^']*'|[^'">])*+>.*?(?:</(?P=raw)\b[^>]*>|\Z)
      | <(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*+)>
      | <[!?/][^>]*>""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_CALLED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)

# Elements that part words no more than the text around them does.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark "
    "nobr q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements without content, which no end tag closes.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold no running text.
OUTSIDE = frozenset("head nav header footer aside form button select menu dialog".split())
# Words in a class, id or role that say the same.
_OUTSIDE_NAMES = re.compile(
    r"(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disclaimer|footer|header|"
    r"menu|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|respond|share|sharing|sidebar|social|"
    r"sponsor\w*|subscribe|toolbar|widget)(?![a-z])",
    re.IGNORECASE,
)
MAIN = ("article", "main")

WORD = 1.0
# The least a tag costs, and what a tag never seen in labelled pages does.
LEAST_TAG, UNKNOWN_TAG = 0.001, 1.0
# Pages can make up any number of tag names; their costs are dealt into files of this size.
TAGS_PER_FILE = 1 << 20
# Spark's xxhash64 starts from this seed.
HASH_SEED = 42


def page_tokens(html: str) -> Iterator[tuple[str, str, bool]]:
    """Tags as ("<name" or "</name", "", inside) and texts as ("", text, inside).

    ``inside`` tells whether the place is within a main element.  Elements that
    hold no running text give their opening tag alone.
    """
    # Open elements: name, whether it holds no running text, whether it is a main element.
    opened: list[tuple[str, bool, bool]] = []
    open_names: Counter[str] = Counter()
    hidden = main = at = 0
    # What parts the words on either side of left-out blocks.
    gap = ""
    for found in _MARKUP.finditer(html):
        if found.start() > at and not hidden:
            yield "", gap + html[at : found.start()], main > 0
            gap = ""
        at = found.end()
        if not found["name"]:
            continue
        name = found["name"].lower()
        tag = ("</" if found["close"] else "<") + name, "", main > 0
        left_out = hidden > 0
        if not left_out:
            yield tag
        elif name == "br" or name not in INLINE:
            gap = " "
        if found["close"]:
            while open_names[name]:
                last, was_hidden, was_main = opened.pop()
                open_names[last] -= 1
                hidden, main = hidden - was_hidden, main - was_main
                if last == name:
                    # It may end an element around those left out.
                    if left_out and not hidden and not was_hidden:
                        yield tag
                    break
        elif name not in EMPTY and not found["attributes"].endswith("/"):
            # The page's own body and main elements stay, whatever they are called.
            apart = name in OUTSIDE and not (name == "header" and main) or (
                name not in ("html", "body", *MAIN) and any(_OUTSIDE_NAMES.search(x[1]) for x in _CALLED.finditer(found["attributes"]))
            )
            opened.append((name, apart, name in MAIN))
            open_names[name] += 1
            hidden, main = hidden + apart, main + (name in MAIN)
    if at < len(html) and not hidden:
        yield "", gap + html[at:], main > 0


def main_text(html: str, weights: dict[str, float] | TagCosts) -> str:
    """The blocks of the best stretch, white space narrowed, joined by blank lines."""
    texts: list[tuple[int, int, str]] = []  # place of the token, block, text
    total, begin, best, span = 0.0, 0, 0.0, (0, 0)
    block = 0
    for place, (tag, text, _) in enumerate(page_tokens(html)):
        if tag:
            total -= weights.get(tag, UNKNOWN_TAG)
            if tag.strip("</") == "br":
                texts.append((place, block, " "))
            elif tag.strip("</") not in INLINE:
                block += 1
        else:
            text = unescape(text)
            total += WORD * len(text.split())
            texts.append((place, block, text))
        if total > best:
            best, span = total, (begin, place)
        if total <= 0:
            total, begin = 0.0, place + 1
    blocks: dict[int, list[str]] = {}
    for place, own, text in texts:
        if best and span[0] <= place <= span[1]:
            blocks.setdefault(own, []).append(text)
    return "\n\n".join(x for x in (" ".join("".join(parts).split()) for parts in blocks.values()) if x)


class TagCosts:
    """Learned costs in files that tasks map; each file has the hashes of some tags, in order, and their costs."""

    def __init__(self, folder: str, names: list[str]):
        self._files = [read_arrays(folder, name) for name in names]
        self.get = lru_cache(maxsize=1 << 14)(self._find)

    def _find(self, tag: str, default: float) -> float:
        code = np.array(xxh64_intdigest(tag, HASH_SEED), np.uint64).astype(np.int64)
        for found in self._files:
            at = np.searchsorted(found["code"], code)
            if at < len(found["code"]) and found["code"][at] == code:
                return float(found["cost"][at])
        return default


def learn_costs(pages: DataFrame, folder: str) -> list[str]:
    """Learn the cost of each tag from all ``pages`` (``html``) that mark their main text.

    A tag costs the logarithm of how much more often it stands outside the main
    text than inside, and a trifle if it is more usual inside.  The costs go to
    files under ``folder``, whose names are returned.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[tuple[str, bool]] = Counter()
            for html in batch["html"].to_pylist():
                seen.update((tag, inside) for tag, _, inside in page_tokens(html) if tag)
            yield pa.RecordBatch.from_pydict({"tag": [t for t, _ in seen], "inside": [i for _, i in seen], "n": list(seen.values())},
                                             pa.schema([("tag", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if held:
            rows = pa.Table.from_batches(held)
            name = f"tags-{uuid.uuid4().hex}"
            write_arrays(folder, name, {c: rows[c].to_numpy() for c in rows.column_names})
            yield pa.RecordBatch.from_pydict({"name": [name]})

    labelled = pages.where(" or ".join(f"html ilike '%<{name}%'" for name in MAIN)).select("html")
    counts = labelled.mapInArrow(count, "tag string, inside boolean, n long").groupBy("tag").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))).alias("outside")
    )
    by_tag = staged(counts, "tag-counts")
    tags, inside, outside = by_tag.agg(F.count("tag"), F.coalesce(F.sum("inside"), F.lit(0)), F.coalesce(F.sum("outside"), F.lit(0))).first()
    odds = F.log((F.col("outside") + 0.5) / (outside + 1)) - F.log((F.col("inside") + 0.5) / (inside + 1))
    costs = by_tag.select(F.xxhash64("tag").alias("code"), F.greatest(F.lit(LEAST_TAG), odds).alias("cost"))
    dealt = costs.repartition(-(-tags // TAGS_PER_FILE) or 1).sortWithinPartitions("code")
    return sorted(row["name"] for row in dealt.mapInArrow(write, "name string").collect())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The columns of ``pages`` but ``html``, and ``text``, the main text of ``html``.

    Character references are decoded, white space in a block becomes one blank,
    and blocks are joined by blank lines.  A null or empty page, or one without
    words outside menus and the like, has an empty text.  Repeated rows are
    kept; a column of the input named ``text`` is replaced.
    """
    folder = scratch_folder(pages.sparkSession, "tag-costs")
    files = learn_costs(pages, folder)
    kept = [c for c in pages.columns if c not in ("html", "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = TagCosts(folder, files)
        for part in (p for batch in batches for p in passes(batch, "html")):
            found = [main_text(html or "", costs) for html in part["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), pa.array(found, pa.string())], [*kept, "text"])

    given = pages.select(*kept, "html")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema if f.name != "html")
    return given.mapInArrow(extract, f"{schema}, text string")
