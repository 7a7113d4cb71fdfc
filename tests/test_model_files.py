"""The exported parameter files, read back in both dialects."""

import pytest
from pyspark.sql import functions as F

from gridspark.plans import jobs, model_files
from gridspark.sources import csv_io
from gridspark.sources.parameter_files import KEYS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exported_files_read_back_equal(spark, data_root, folder, tmp_path):
    found = jobs.export_model_inputs(spark, f"{data_root}/{folder}", str(tmp_path / "files"))
    rows = {tuple(r)[:5]: r["value"] for r in found.collect()}
    assert len(rows) == found.count()
    declared = spark.read.parquet(f"{data_root}/{folder}/model_inputs.parquet")
    counts = {r["file"]: sum(r[k] for k in KEYS) for r in declared.groupBy("file").agg(*[F.max((F.col(k) != "").cast("int")).alias(k) for k in KEYS]).collect()}
    assert len(counts) == 23 and {f for _, f, *_ in rows} == counts.keys()
    for dialect, (sep, point) in csv_io.DIALECTS.items():
        read = {}
        for r in spark.read.text(str(tmp_path / "files" / f"dialect={dialect}")).withColumn("path", F.input_file_name()).collect():
            read.setdefault((r["zone"], r["file"], r["path"]), []).append(r["value"].split(sep))
        assert len(read) == len({(z, f) for z, f, _ in read}), "one text file for each"
        back = {}
        for (zone, file, _), lines in read.items():
            if file == model_files.MATRIX:
                assert lines[0][0] == "week" and [int(x[0]) for x in lines[1:]] == sorted(int(x[0]) for x in lines[1:])
                lines = [[week, t, v] for week, *values in lines[1:] for t, v in zip(lines[0][1:], values, strict=True)]
            for *keys, value in lines:
                assert len(keys) == counts[file]
                back[zone, file, *keys, *[""] * (3 - len(keys))] = None if value == "NA" else float(value.replace(point, "."))
        assert back == rows
