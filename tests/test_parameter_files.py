"""Hand-edited parameter lines against a plain loop over the same lines."""

import math
import re
from collections import defaultdict

from gridspark.plans import jobs
from gridspark.sources import parameter_files as pf

# Made-up lines of two studies, one in each dialect, with the mistakes that people make.
LINES = """1|caps|* comment
1|caps|
1|caps|   * another
1|caps|PV, 1.5
1|caps| pv ,1.50
1|caps|coal,2
1|caps|COAL,3
1|caps|wind,1
1|caps|TAC,NA
1|caps|TAC,
1|caps|lake,1
1|caps|lake,NA
1|caps|river,1e400
1|caps|river,1,5
1|caps|river
1|caps|step,n/a
1|caps|,4
1|other|PV,1
1|cost|2015,low,-1e-3
1|cost|2015,LOW,-0.001
1|cost|2016,high,5
1|cost|2016,5
2|caps|PV;1,5
2|caps|coal;1.5
2|cost|2015;low;+2,5E1
2|cost|2015;high;3
2|cost|2015;high;3
2|cost|2015;high;4""".split("\n")
DECLARED = [("caps", t, "", "", 1.0) for t in ("PV", "coal", "TAC", "lake", "river", "step")] + [("cost", y, s, "", 1.0) for y in ("2015", "2016") for s in ("low", "high")] + [("load_factor", "1", "PV", "", 0.5)]


def read_by_hand(lines, declared):
    """{line_id: (status, keys, value)} by going through the lines one by one."""
    labels = defaultdict(lambda: [{}, {}, {}])
    for file, *keys, _ in declared:
        for column, key in zip(labels[file], keys):
            if key:
                column[key.lower()] = key
    found, given = {}, defaultdict(dict)
    for line_id, study, file, _, text in lines:
        if not text.strip() or text.strip().startswith("*"):
            continue
        sep, point = (";", ",") if ";" in text else (",", ".")
        *keys, value = [x.strip() for x in text.split(sep)]
        number = re.fullmatch(rf"[+-]?(\d+[{point}]?\d*|[{point}]\d+)([eE][+-]?\d+)?", value)
        typed = float(value.replace(point, ".")) if number else None
        columns = [c for c in labels[file] if c] if file in labels else None
        if columns is None:
            found[line_id] = ("unknown_file",)
        elif len(keys) != len(columns) or (typed is None and value not in ("", "NA")) or math.isinf(typed or 0):
            found[line_id] = ("malformed",)
        elif any(k.lower() not in c for k, c in zip(keys, columns)):
            found[line_id] = ("unknown_label",)
        else:
            spelled = tuple(c[k.lower()] for k, c in zip(keys, columns)) + ("",) * (3 - len(keys))
            given[study, file, *spelled][line_id] = typed
    for key, values in given.items():
        for line_id, value in values.items():
            found[line_id] = ("ok", *key[2:], value) if len(set(values.values())) == 1 else ("conflict",)
    return found, given


def test_lines_and_missing_parameters(spark):
    lines = [(i, int(s), f, i, t) for i, (s, f, t) in enumerate(x.split("|", 2) for x in LINES)]
    df = spark.createDataFrame(lines, "line_id bigint, study_id bigint, file string, line_no int, text string")
    declared = spark.createDataFrame(DECLARED, "file string, key1 string, key2 string, key3 string, value double")
    want, given = read_by_hand(lines, DECLARED)
    found = {r["line_id"]: tuple(r[c] for c in ("status", *pf.KEYS, "value")) for r in pf.checked_lines(df, declared).collect()}
    assert found == {k: v + (None,) * (5 - len(v)) for k, v in want.items()}
    assert {v[0] for v in want.values()} == {"ok", "conflict", "malformed", "unknown_label", "unknown_file"}
    missing = {(s, *d[:4]): "empty" if (s, *d[:4]) in given else "absent" for s in (1, 2) for d in DECLARED[:-1] if all(v is None for v in given.get((s, *d[:4]), {}).values())}
    assert {tuple(r)[:5]: r["reason"] for r in pf.missing_parameters(df, declared).collect()} == missing


def test_every_line_of_a_study_folder(spark, odd_dir, tmp_path):
    lines = spark.read.parquet(f"{odd_dir}/parameter_lines.parquet").select("line_id", "study_id", "file", "line_no", "text")
    declared = spark.read.parquet(f"{odd_dir}/model_inputs.parquet").select("file", *pf.KEYS, "value").collect()
    want, _ = read_by_hand(map(tuple, lines.collect()), map(tuple, declared))
    found = jobs.check_parameter_files(spark, odd_dir, str(tmp_path)).collect()
    assert {r["line_id"]: tuple(r)[4:] for r in found} == {k: v + (None,) * (5 - len(v)) for k, v in want.items()}
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert quarantine.count() == sum(v[0] != "ok" for v in want.values()) and quarantine.where("text is null").count() == 0
    stored = spark.read.parquet(f"{tmp_path}/parameters")
    assert 0 < stored.count() == stored.dropDuplicates(["study_id", "file", *pf.KEYS]).count()
