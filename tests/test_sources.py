"""CSV sources and sinks: the raw meter export, week x technology matrices and report tables."""

from pyspark.sql import functions as F

from gridspark.sources import csv_io, meter

# The export's headers, accented as it ships them, and the names used here.
EXPORT_COLUMNS = {
    "Périmètre": "zone", "Date": "reading_date", "Heures": "reading_time", "Consommation": "consumption_mw",
    "Ech. physiques": "exchange_mw", "Solaire": "solar_mw", "Eolien": "wind_mw", "Nucléaire": "nuclear_mw",
    "Hydraulique - Fil de l'eau + éclusée": "river_mw", "Hydraulique - Lacs": "lake_mw",
}
MEASURES = ["consumption_mw", "exchange_mw", "solar_mw", "wind_mw", "nuclear_mw", "river_mw", "lake_mw"]


def test_meter_export_reads_typed_rows_and_keeps_the_footer_for_validation(spark, tmp_path):
    # made-up export: two hours, a half-hour, an empty measure and the disclaimer footer
    text = "\n".join([
        ",".join(EXPORT_COLUMNS),
        "ZN-A,2015-01-04,00:00,61000,-1200.5,-3,2500,52000,4100,1800",
        "ZN-A,2015-01-04,00:30,60500,-1100,-3,2450,52000,4100,1790",
        "ZN-A,2015-01-04,01:00,59000,,-2,2400,51900,4000,1700",
        "Les données sont fournies à titre indicatif,,,,,,,,,",
    ])
    path = tmp_path / "export.csv"
    path.write_text(text + "\n", encoding="utf-8")
    df = csv_io.read_meter_feed(spark, str(path), EXPORT_COLUMNS, MEASURES)
    assert df.columns == list(EXPORT_COLUMNS.values())
    rows = df.orderBy("reading_time").collect()
    assert len(rows) == 4
    first = [r for r in rows if r.reading_time == "00:00"][0]
    assert first.exchange_mw == -1200.5 and first.lake_mw == 1800.0 and first.zone == "ZN-A"
    assert [r for r in rows if r.reading_time == "01:00"][0].exchange_mw is None
    footer = [r for r in rows if r.reading_time is None][0]
    assert all(getattr(footer, m) is None for m in MEASURES)

    typed = df.withColumn("feed_id", F.lit(1).cast("bigint")).withColumn(
        "published_at", F.lit("2015-01-05 00:00:00").cast("timestamp_ntz"))
    current = meter.current_hourly_readings(typed).collect()
    # the half-hour is dropped; the hour with an empty measure and the footer are incomplete
    assert [r.ts.hour for r in current] == [0]
    reasons = {r.reading_time: r.reason for r in meter.meter_quarantine(typed).collect()}
    assert set(reasons) == {"01:00", None}


def test_matrix_reads_long_with_nulls(spark, tmp_path):
    # made-up week x technology availability matrix
    path = tmp_path / "matrix.csv"
    path.write_text("Week,coal,CCGT,nuc_hist\n1,0.9,0.85,0.91\n2,NA,0.8, 0.74\n", encoding="utf-8")
    got = {(r.Week, r.technology): r.value for r in csv_io.read_matrix(spark, str(path), "Week").collect()}
    assert got == {(1, "coal"): 0.9, (1, "CCGT"): 0.85, (1, "nuc_hist"): 0.91,
                   (2, "coal"): None, (2, "CCGT"): 0.8, (2, "nuc_hist"): 0.74}


def test_report_quotes_text_and_keeps_decimal_points(spark, tmp_path):
    df = spark.createDataFrame([("Capex", 2015, 1500.25, 'say "hi"'), ("Fixed_OM", 2020, None, None)],
                               "sheet string, year int, PV double, note string")
    lines = [r.line for r in csv_io.report_lines(df).collect()]
    assert lines[0] == '"sheet";"year";"PV";"note"'
    assert sorted(lines[1:]) == ['"Capex";2015;1500.25;"say ""hi"""', '"Fixed_OM";2020;NA;NA']
    out = str(tmp_path / "report")
    csv_io.write_report(df, out)
    written = spark.read.text(out).collect()
    assert sorted(r.value for r in written) == sorted(lines)


def test_an_overlong_year_is_quarantined(spark):
    from pyspark.sql import functions as F

    from gridspark.functions import domain
    from gridspark.sources import cost_sheets

    raw = spark.createDataFrame([("Capex", "20150000000"), ("Capex", "2016")], "sheet string, year string").select(
        "*", *[F.lit("1,5").alias(t) for t in domain.TECHNOLOGIES])
    assert [(r.year, r.reason) for r in cost_sheets.cost_quarantine(raw).collect()] == [("20150000000", "bad_year")]
