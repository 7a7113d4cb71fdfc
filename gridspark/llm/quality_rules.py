"""Rules for well-formed text whose cutoffs follow the documents themselves.

A few measures of each text (word length, symbols, repeated lines, repeated
phrases) are compared with what is usual for documents of the same language
and source.  Usual is told by quantile sketches: one small sketch for each
language and source, built where the rows lie and merged afterwards.  A group
of few documents takes the merged sketch of its language, or that of all
documents.  A document fails where a measure lies far outside the middle half
of its group.

Everything runs as DataFrame expressions.  Only measures are shuffled, never
texts, and the table of cutoffs has one row for each language and source.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm import tables

WHITE_SPACE = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
REPEATED_PERCENT = 50  # words in repeated phrases
GROUP_ROWS = 200  # documents that a group's own quartiles need
SKETCH_K = 800  # quartiles are right to about half a percent of the ranks
FENCE = 3.0  # distances between the quartiles that a measure may lie outside them


@dataclass(frozen=True)
class Rule:
    """A measure of a text, how far from the quartiles it may always lie, and whether low values fail too."""

    rate: Callable[[Column], Column]
    slack: float
    both_sides: bool = False


RULES = {
    "word_length": Rule(lambda m: m["word_chars"] / m["n_words"], 1.5, both_sides=True),
    "symbol_share": Rule(lambda m: m["n_symbols"] / m["word_chars"], 0.03),
    "repeated_line_share": Rule(lambda m: m["n_dup_lines"] / m["n_lines"], 0.4),
    "repeated_word_share": Rule(lambda m: m["n_repeat_words"] / m["n_words"], 0.3),
}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words that the text has twice or more.

    Windows are sorted by their hash, so equal ones become neighbours; then
    each repeated window adds the words that the one before it didn't cover.
    """

    def repeated(windows: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(windows, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(windows, i + 1)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(windows, same), lambda x: x["i"]))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    windows = lambda found: F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    add = lambda a, i: F.struct((a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last"))
    covered = lambda at: F.aggregate(at, start, add)["n"]
    counted = _with(hashes, lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), covered(_with(windows(found), repeated))).otherwise(0))
    return F.when(F.size(words) >= 3, counted).otherwise(0)


def measures(text: Column) -> Column:
    """What the rules look at, as a struct of counts; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE)), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(WHITE_SPACE)) != "")
    counts = lambda w, x: {
        "n_words": F.size(w),
        "word_chars": F.length(F.array_join(w, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_lines": F.size(x),
        "n_dup_lines": F.size(x) - F.size(F.array_distinct(x)),
        "n_repeat_words": _repeated_words(w),
    }
    return _with(words, lambda w: _with(lines, lambda x: F.struct(*[v.cast("long").alias(k) for k, v in counts(w, x).items()])))


def base_failed(m: Column) -> Column:
    """Whether a text fails whatever its group: too few words, or too many in repeated phrases."""
    return (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > REPEATED_PERCENT * m["n_words"])


def cutoffs(measured: DataFrame, m: str = "measures") -> DataFrame:
    """The least and the greatest value of each measure that passes, for each (lang, source).

    Documents that fail anyway tell nothing about what is usual.  A group
    without any other has no row.
    """
    rates = {k: rule.rate(F.col(m)) for k, rule in RULES.items()}
    usual = measured.where(~base_failed(F.col(m)))
    own = usual.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(v, SKETCH_K).alias(k) for k, v in rates.items()])
    merged = lambda df, suffix: [F.kll_merge_agg_double(k, SKETCH_K).alias(f"{k}{suffix}") for k in df]
    by_lang = own.groupBy(F.col("lang").alias("_lang")).agg(*merged(RULES, "_lang"))
    of_all = own.agg(*merged(RULES, "_all"))
    groups = own.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang"))).crossJoin(F.broadcast(of_all))
    enough = lambda sketch: F.kll_sketch_get_n_double(sketch) >= GROUP_ROWS

    def limits(name: str, rule: Rule) -> Column:
        sketch = F.when(enough(name), F.col(name)).when(enough(f"{name}_lang"), F.col(f"{name}_lang")).otherwise(F.col(f"{name}_all"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        reach = F.greatest(FENCE * (high - low), F.lit(rule.slack))
        return F.struct((low - reach if rule.both_sides else F.lit(None).cast("double")).alias("least"), (high + reach).alias("most")).alias(name)

    return groups.select("lang", "source", F.struct(*[limits(k, r) for k, r in RULES.items()]).alias("cutoffs"))


def passes(m: Column, limits: Column) -> Column:
    """Whether measures lie within the cutoffs of their group; a group without cutoffs lets all pass."""
    inside = lambda k, rule: (rule.rate(m) <= limits[k]["most"]) & (rule.rate(m) >= F.coalesce(limits[k]["least"], F.lit(float("-inf"))))
    verdict = reduce(Column.__and__, [inside(k, rule) for k, rule in RULES.items()])
    return F.when(base_failed(m), False).otherwise(F.coalesce(verdict, F.lit(True)))


def judge(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, lang, source, its `measures`, `base_failed` and `kept`.

    A null language or source is a group like any other.  Rows with a null or
    repeated doc_id are judged one by one.  Other columns than doc_id, text,
    lang and source are not read.
    """
    found = tables.staged(docs.select("doc_id", "lang", "source", measures(F.col("text")).alias("measures")))
    limits = tables.staged(cutoffs(found)).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = found["lang"].eqNullSafe(limits["_lang"]) & found["source"].eqNullSafe(limits["_source"])
    m = F.col("measures")
    return found.join(limits, same, "left").select("doc_id", "lang", "source", "measures", base_failed(m).alias("base_failed"), passes(m, F.col("cutoffs")).alias("kept"))


def drop_flagged(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their columns as they are."""
    m, limits_name = tables.free_name(docs, "measures"), tables.free_name(docs, "cutoffs")
    with_counts = docs.withColumn(m, measures(F.col("text")))
    limits = tables.staged(cutoffs(with_counts, m)).select(F.struct("lang", "source").alias("_group"), F.col("cutoffs").alias(limits_name))
    same = F.struct(with_counts["lang"], with_counts["source"]).eqNullSafe(limits["_group"])
    return with_counts.join(limits, same, "left").where(passes(F.col(m), F.col(limits_name))).select(*[docs[f"`{c}`"] for c in docs.columns])


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of a corpus folder."""
    m = F.col("measures")
    counts = [m[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judge(tables.table(spark, folder, "documents")).select("doc_id", *counts, "base_failed", "kept")
