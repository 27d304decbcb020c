"""Examples against a plain reading of their definition, and back to the exact text."""

from __future__ import annotations

import hashlib
import random
import re

from starmart.llm.fill_in_middle import exchange, fill_in_middle, restore_texts


def plain_example(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_blocks_change_places():
    for text in (b"", b"a", b"abc", b"abcdefgh"):
        for cut in range(len(text) + 1):
            found = bytearray(text)
            exchange(found, 0, cut, len(text))
            assert found == text[cut:] + text[:cut]


def test_examples_and_their_texts(spark):
    rng = random.Random(3)
    # Made-up texts: marks and parts of marks, several bytes a character, line ends, and one very long text.
    parts = ["ab", "Z", "é", "漢", "🙂", " ", "\n", "<", "P>", "<S", ">", "<P", "1", "\r\n", "é"]
    texts = [None, "", "x", "é", "a<M>b", "<P", "word " * 200_000] + ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(600)]
    rows = [*enumerate(texts), (3, "é"), (None, "no id at all"), (None, None), (-5, "less than nothing")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, output string, n int")
    found = restore_texts(fill_in_middle(docs)).collect()
    key = lambda x: tuple((v is not None, v) for v in x)
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in found), key=key) == sorted(
        ((i, *plain_example(i, t)) for i, t in rows), key=key
    )
    assert sorted(r.restored for r in found) == sorted(t or "" for _, t in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert restore_texts(fill_in_middle(docs.limit(0))).count() == 0
