"""The counts behind the quality rules against plain loops, and what the cutoffs let pass."""

from __future__ import annotations

import random
import re
from collections import Counter

from gridspark.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines), len(lines) - len(set(lines)), len(repeated)


def documents() -> list[tuple]:
    """Made-up texts of two sources; in the second one symbols are usual. Some are odd, some break a rule."""
    r = random.Random(8)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(r.randint(2, 8)))
    prose = lambda n=80: "\n".join(" ".join(word() for _ in range(8)) for _ in range(n // 8))
    code = lambda: " ".join(f"{word()} | {word()} ##" for _ in range(40))
    out = [(prose(), "en", "news") for _ in range(300)] + [(code(), "en", "code") for _ in range(300)]
    out += [(code(), "en", "news"), (prose() + " ab cd ef" * 400, "en", "news"), (prose(40), "en", "news")]
    out += [(None, "en", "news"), ("", None, None), (" \x0b\r\n\n ", "en", None), ("a a a a", "en", "news"), ("a b c\ra b c\n \na b c\r\nx\x1cy é", "fr", None), (prose(8000), None, "news"), (prose(), None, "small")]
    return [(i, *d, "x") for i, d in enumerate(out)]


def test_rules(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, measures string").repartition(3)
    found = {r["doc_id"]: r for r in quality_rules.judge(docs).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        m = found[doc_id]["measures"]
        assert tuple(m[k] for k in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")) == counts(text)
        n, *_, repeated = counts(text)
        assert found[doc_id]["base_failed"] == (n < 50 or 100 * repeated > 50 * n)
    # Symbols fail a text where they are rare, not where they are usual.
    assert sorted(k for k, r in found.items() if not r["kept"]) == [*range(600, 608)]
    kept = quality_rules.drop_flagged(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {k for k, r in found.items() if r["kept"]}
    assert quality_rules.judge(docs.limit(0)).count() == 0
