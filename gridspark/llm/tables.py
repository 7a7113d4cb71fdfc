"""Reading the corpus tables and the small column helpers the operators share."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file; the folder defaults to TOKENIZER_DIR and must exist on every executor."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_key(column: str = "text") -> Column:
    """64-bit identity of a text; null counts as empty."""
    return F.xxhash64(whole_text(column))


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate files, which driver and executors share.

    It is the one in `spark.checkpoint.dir`.  A session on one machine may
    leave that unset and gets a new temporary folder; a cluster must name one.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="corpus-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def staged(df: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it back, so that later steps start from files."""
    path = f"{shared_folder(df.sparkSession)}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """A column name that the table doesn't have yet."""
    while name.lower() in map(str.lower, df.columns):
        name = f"_{name}"
    return name
