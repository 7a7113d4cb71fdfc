"""Checking parameter files that were edited by hand, line by line, against the parameters the model declares.

``lines`` is (line_id, study_id, file, line_no, text) and ``declared`` the
model's own parameters (file, key1, key2, key3, value), unused keys empty.
The labels a file may use are a small table, one row per file, that is
broadcast; lines may come from any number of studies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.functions.columns import NUMBER_PATTERN, strip_ws

KEYS = ("key1", "key2", "key3")
TABLE_FILES = ("load_factor",)  # files with a header, which studies don't keep as lines


def file_labels(declared: DataFrame) -> DataFrame:
    """(file, n_keys, labels): per file and key, a map from the label in lower case to its spelling."""
    used = declared.groupBy("file").agg(*[F.collect_set(F.when(F.col(k) != "", F.col(k))).alias(k) for k in KEYS])
    spelled = [F.map_from_entries(F.transform(k, lambda x: F.struct(F.lower(x), x))) for k in KEYS]
    n_keys = sum((F.size(k) > 0).cast("int") for k in KEYS)
    return used.select("file", n_keys.alias("n_keys"), F.array(*spelled).alias("labels"))


def _number(text: Column, comma: Column) -> Column:
    """A finite number in the line's dialect, else null."""
    point = F.when(comma, F.when(~text.contains("."), F.translate(text, ",", "."))).otherwise(text)
    value = F.when(point.rlike(NUMBER_PATTERN), point.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def labelled_lines(lines: DataFrame, declared: DataFrame) -> DataFrame:
    """Read each line that isn't blank or a comment: its keys as declared, its value, and as ``fault`` what is wrong with it alone.

    A line with a semicolon has fields between semicolons and a decimal comma;
    any other has commas and a decimal point.
    """
    text = strip_ws("text")
    rows = lines.where((text != "") & ~text.startswith("*")).join(F.broadcast(file_labels(declared)), "file", "left")
    comma = F.col("text").contains(";")
    fields = F.transform(F.when(comma, F.split("text", ";")).otherwise(F.split("text", ",")), strip_ws)
    rows = rows.withColumns({"_comma": comma, "_fields": fields})
    last = F.element_at("_fields", -1)
    rows = rows.withColumns({"_value": _number(last, F.col("_comma")), "_null": last.isin("", "NA")})
    label = lambda i: F.when(F.col("n_keys") > i, F.try_element_at(F.col("labels")[i], F.lower(F.get("_fields", F.lit(i))))).otherwise("")
    rows = rows.withColumns({k: label(i) for i, k in enumerate(KEYS)})
    fault = (F.when(F.col("n_keys").isNull(), "unknown_file")
             .when((F.size("_fields") != F.col("n_keys") + 1) | (F.col("_value").isNull() & ~F.col("_null")), "malformed")
             .when(F.greatest(*[F.col(k).isNull() for k in KEYS]), "unknown_label"))
    return rows.select("line_id", "study_id", "file", "line_no", fault.alias("fault"), *KEYS, F.col("_value").alias("value"))


def checked_lines(lines: DataFrame, declared: DataFrame) -> DataFrame:
    """One row per line that isn't blank or a comment: its status and, where that is ok, its keys and value.

    Two lines of a study that give the same parameter different values, one of
    them perhaps NA, are both in conflict; lines that repeat each other are ok.
    """
    rows = labelled_lines(lines, declared)
    same = ["study_id", "file", *KEYS]
    some_null = F.count("value").between(1, F.count(F.lit(1)) - 1)
    differing = rows.where("fault is null").groupBy(*same).agg((some_null | (F.min("value") != F.max("value"))).alias("_conflict"))
    found = rows.join(differing.where("_conflict"), same, "left")
    found = found.withColumn("status", F.coalesce("fault", F.when(F.col("_conflict"), "conflict"), F.lit("ok")))
    ok = F.col("status") == "ok"
    return found.select("line_id", "study_id", "file", "line_no", "status", *[F.when(ok, F.col(c)).alias(c) for c in (*KEYS, "value")])


def typed_parameters(checked: DataFrame) -> DataFrame:
    """The parameters of all studies, each once: study_id, file, keys and value."""
    return checked.where("status = 'ok'").select("study_id", "file", *KEYS, "value").distinct()


def missing_parameters(lines: DataFrame, declared: DataFrame) -> DataFrame:
    """Parameters that a study gives no value, which the model would read as 0.

    A parameter is ``empty`` where a line names it without a value, else
    ``absent``.  One that a study gives contradicting values is not missing.
    Each study is compared with all declared parameters, a table of fixed size.
    """
    same = ["study_id", "file", *KEYS]
    wanted = declared.where(~F.col("file").isin(*TABLE_FILES)).select("file", *KEYS).distinct()
    every = lines.select("study_id").distinct().crossJoin(F.broadcast(wanted))
    given = labelled_lines(lines, declared).where("fault is null").groupBy(*same).agg(F.max(F.col("value").isNotNull()).alias("_given"))
    found = every.join(given, same, "left").where(~F.coalesce("_given", F.lit(False)))
    return found.select(*same, F.when(F.col("_given").isNull(), "absent").otherwise("empty").alias("reason"))
