"""Parameter files for an external model, the hand-typed CSV they come from,
the raw meter export, and report tables.

Two dialects: ``point`` is comma-separated with a decimal point, ``comma`` is
semicolon-separated with a decimal comma.  Missing values are written as NA.
A parameter file is the text of its lines, so ``parameter_lines`` is a plain
DataFrame that can be checked, and ``write_parameter`` writes exactly it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from gridspark.functions.columns import parse_locale_double

DIALECTS = {"point": (",", "."), "comma": (";", ",")}


def _text(df: DataFrame, c: str, decimal: str) -> F.Column:
    typ = df.schema[c].dataType
    t = F.col(c).cast("string")
    if isinstance(typ, (DoubleType, FloatType)) and decimal != ".":
        t = F.translate(t, ".", decimal)
    return F.coalesce(t, F.lit("NA"))


def parameter_lines(df: DataFrame, dialect: str = "point", header: bool = False) -> DataFrame:
    """One ``line`` per row (and a header line first when asked), in column order."""
    sep, decimal = DIALECTS[dialect]
    body = df.select(F.concat_ws(sep, *[_text(df, c, decimal) for c in df.columns]).alias("line"),
                     F.lit(1).alias("_order"))
    if not header:
        return body.select("line")
    head = df.sparkSession.createDataFrame([(sep.join(df.columns), 0)], "line string, _order int")
    return head.unionByName(body).orderBy("_order").select("line")


def write_parameter(df: DataFrame, path: str, dialect: str = "point", header: bool = False) -> None:
    """Write a parameter table as one text file.

    Parameter tables are bounded by the model's dimensions (years x
    technologies x scenarios, a few thousand rows at most), so they are
    written by a single task to give the external model one file.
    """
    parameter_lines(df, dialect, header).coalesce(1).write.mode("overwrite").text(path)


def read_locale_csv(spark: SparkSession, path: str, columns: list[str], numeric: list[str]) -> DataFrame:
    """Read a ``;``-separated sheet with a header, decimal commas, ``#`` comments and NA."""
    raw = (spark.read.option("sep", ";").option("header", True).option("comment", "#")
           .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
           .schema(", ".join(f"`{c}` string" for c in columns)).csv(path))
    return raw.select(*[parse_locale_double(c).alias(c) if c in numeric else F.col(c) for c in columns])


def read_parameter(spark: SparkSession, path: str, schema: str, dialect: str = "point") -> DataFrame:
    """Read a headerless parameter file back with its schema."""
    sep, decimal = DIALECTS[dialect]
    names = [p.split()[0] for p in schema.split(",")]
    raw = spark.read.option("sep", sep).option("nullValue", "NA").schema(
        ", ".join(f"`{n}` string" for n in names)).csv(path)
    out = []
    for part in schema.split(","):
        n, t = part.split()
        c = F.col(n)
        if t in ("double", "float") and decimal != ".":
            c = F.translate(c, decimal, ".")
        out.append(c.cast(t).alias(n))
    return raw.select(*out)


def read_meter_feed(spark: SparkSession, path: str, columns: dict[str, str], numeric: list[str]) -> DataFrame:
    """Read the comma-separated meter export as the feed's raw rows.

    ``columns`` maps the export's header names (accented, with spaces) to the
    names used here; ``numeric`` lists the renamed columns typed as double.
    Quoting is off, as in the export, and a value that does not parse (the
    disclaimer footer, an empty cell) becomes null instead of failing the
    read, so validation downstream can quarantine the row.  The reader splits
    the files across tasks like any CSV source.
    """
    raw = (spark.read.option("sep", ",").option("header", True).option("quote", "\u0000")
           .option("mode", "PERMISSIVE").option("encoding", "UTF-8")
           .schema(", ".join(f"`{h}` string" for h in columns)).csv(path))
    out = []
    for header, name in columns.items():
        c = F.col(f"`{header}`")
        out.append((F.expr(f"try_cast(trim(`{header}`) AS double)") if name in numeric else c).alias(name))
    return raw.select(*out)


def read_matrix(spark: SparkSession, path: str, row_key: str, name: str = "technology",
                value: str = "value") -> DataFrame:
    """Read a headed matrix (one row per ``row_key``, one column per label) as long rows.

    (row_key int, name string, value double); empty cells and NA give a null value.
    """
    raw = spark.read.option("sep", ",").option("header", True).option("nullValue", "NA").csv(path)
    labels = [c for c in raw.columns if c != row_key]
    long = raw.unpivot([row_key], labels, name, "_v")
    return long.select(F.col(row_key).cast("int").alias(row_key), name,
                       F.expr("try_cast(trim(_v) AS double)").alias(value))


def report_lines(df: DataFrame) -> DataFrame:
    """Report text: a quoted header, then one ``;``-separated line per row with
    text quoted (inner quotes doubled), numbers with a decimal point and NA for null."""
    def cell(c):
        typ = df.schema[c].dataType
        t = F.col(f"`{c}`").cast("string")
        if not isinstance(typ, NumericType):
            t = F.concat(F.lit('"'), F.replace(t, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(t, F.lit("NA"))

    head = ";".join('"' + c.replace('"', '""') + '"' for c in df.columns)
    body = df.select(F.concat_ws(";", *[cell(c) for c in df.columns]).alias("line"), F.lit(1).alias("_order"))
    top = df.sparkSession.createDataFrame([(head, 0)], "line string, _order int")
    return top.unionByName(body).orderBy("_order").select("line")


def write_report(df: DataFrame, path: str) -> None:
    """Write a report table (a chart's data or a documentation table) as one text file.

    Report tables are small summaries (milestone years x technologies, chart
    series), so one task writes them to give one file.
    """
    report_lines(df).coalesce(1).write.mode("overwrite").text(path)
