"""URL filter: rules for hosts and paths, then a classifier over the words in the address.

Names in addresses run words together.  Every run of letters is split into the
words that are most probable by their frequency in the pages' own texts
(Viterbi over all splits).  A multinomial naive Bayes model then weighs the
words of host and path.  Its examples are the addresses themselves: those that
hold one of a few telling words are unwanted, the rest are not, and the model
learns which other words keep them company.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.staging import staged
from starmart.llm.words import LOWER, passes, split_words
from starmart.session import reliable_checkpoint

# Words that mark an address as an example of unwanted pages.
TELLING_WORDS = ("adult", "ads", "bets", "casino", "gambling", "pills", "poker", "porn", "spam", "viagra", "xxx")
# Longest word looked for in a name.
LONGEST_WORD = 20
# Host and path of an address.
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LETTERS = np.zeros(256, bool)
_LETTERS[97:123] = True


def with_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty without "://"."""
    address = F.coalesce(F.col(url), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumn("host", F.translate(F.regexp_extract(address, _PARTS, 1), upper, upper.lower())).withColumn(
        "path", F.regexp_extract(address, _PARTS, 2)
    )


def matching_rule(rules: Sequence[tuple[str, str]]):
    """The longest of ``rules`` (``host/path``, verdict) that fits a row's ``host`` and ``path``, as a struct."""
    found = None
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        host, _, path = rule.partition("/")
        fits = (F.concat(F.lit("."), "host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")
        value = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return found


def word_counts(pages: DataFrame) -> DataFrame:
    """``word`` and ``n`` for all runs of the letters a-z in the texts of ``pages`` (``html``), A-Z lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in passes(batch, "html")):
            plain = pc.replace_substring_regex(pc.fill_null(part["html"], ""), r"<[^>]*>", " ")
            words = split_words(plain, _LETTERS, LOWER)
            short = words.ends - words.starts <= LONGEST_WORD
            _, first, n = np.unique(words.hashes()[short], return_index=True, return_counts=True)
            text, begin, end = words.data.tobytes(), words.starts[short][first], words.ends[short][first]
            found = [text[a:b].decode() for a, b in zip(begin.tolist(), end.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(n)], ["word", "n"])

    return pages.select("html").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def best_split(name: str, known: dict[tuple[int, int], int], total: int) -> list[str]:
    """The most probable split of ``name``; ``known`` has the count of the word at (start, length).

    A stretch that is no known word counts as one that is ten times rarer with
    each letter.
    """
    scale = math.log10(max(10, total))
    best = [(0.0, 0)] + [(-math.inf, 0)] * len(name)
    for end in range(1, len(name) + 1):
        for start in range(max(0, end - LONGEST_WORD), end):
            n = known.get((start, end - start))
            score = best[start][0] + (math.log10(n) - scale if n else start - end - scale)
            if score > best[end][0]:
                best[end] = (score, start)
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``name`` and its ``words`` for every distinct ``name`` (letters a-z), by the ``counts`` of words."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    pieces = (
        names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start"))
        .select("name", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1))).alias("length"))
        .withColumn("word", F.col("name").substr(F.col("start"), F.col("length")))
    )
    # A name has at most LONGEST_WORD known words from each of its letters.
    known = pieces.join(counts, "word").groupBy("name").agg(F.collect_list(F.struct("start", "length", "n")).alias("known"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["name"].to_pylist(), batch["known"].to_pylist())
            words = [best_split(name, {(k["start"] - 1, k["length"]): k["n"] for k in own or ()}, total) for name, own in rows]
            yield pa.RecordBatch.from_arrays([batch["name"], pa.array(words, pa.list_(pa.string()))], ["name", "words"])

    return names.join(known, "name", "left").mapInArrow(split, "name string, words array<string>")


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], telling: Sequence[str] = TELLING_WORDS) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``, ``html``): "allow" or "block".

    ``rules`` pair a host and path, such as "example.com/en/", with a verdict;
    a rule fits its host and all subdomains, if the path begins with the rule's,
    and the longest that fits decides.  Other rows go by the model's
    ``score``, the log odds that the address is unwanted.  A null or malformed
    url has an empty host and path and no words to hold against it.  Repeated
    rows are kept.  Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``
    and ``score``.
    """
    parted = with_parts(pages.select("page_id", "url")).drop("url")
    # Addresses with the same names are judged once, however many pages they have.
    key = F.array_join(F.regexp_extract_all(F.lower(F.concat_ws(" ", "host", "path")), F.lit("[a-z]+"), F.lit(0)), " ")
    keyed = parted.withColumn("names", key)
    addresses = reliable_checkpoint(keyed.groupBy("names").agg(F.count(F.lit(1)).alias("n")))
    named = addresses.where("names <> ''").select("names", "n", F.explode(F.split("names", " ")).alias("name"))
    words = named.join(split_names(named.select("name").distinct(), staged(word_counts(pages), "word-counts")), "name").select("names", "n", F.explode("words").alias("word"))
    marked = words.groupBy("names").agg(F.max(F.col("word").isin(*telling)).alias("unwanted"))
    tokens = reliable_checkpoint(words.join(marked, "names"))

    # Smoothed by one occurrence in each class.
    by_word = tokens.groupBy("word").agg(
        F.sum(F.when(F.col("unwanted"), F.col("n")).otherwise(0)).alias("bad"), F.sum(F.when(F.col("unwanted"), 0).otherwise(F.col("n"))).alias("good")
    )
    sums = by_word.agg(F.sum("bad"), F.sum("good"), F.count(F.lit(1))).first()
    bad, good, distinct = (x or 0 for x in sums)
    classes = addresses.join(marked, "names", "left").groupBy(F.coalesce("unwanted", F.lit(False)).alias("unwanted")).agg(F.sum("n").alias("n"))
    prior = {r.unwanted: r.n for r in classes.collect()}
    start = math.log((prior.get(True, 0) + 1) / (prior.get(False, 0) + 1))
    weight = F.log((F.col("bad") + 1) / F.lit(float(bad + distinct + 1))) - F.log((F.col("good") + 1) / F.lit(float(good + distinct + 1)))
    scores = tokens.join(by_word.select("word", weight.alias("weight")), "word").groupBy("names").agg((F.sum("weight") + start).alias("score"))

    judged = keyed.join(scores, "names", "left").withColumn("score", F.coalesce("score", F.lit(start))).withColumn("found", matching_rule(rules))
    own = F.when(F.col("score") > 0, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", own).alias("verdict"), "score")
