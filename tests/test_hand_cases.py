"""Hand-made rows for the edge cases the generated tables rarely reach.

All ids, times and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortml.functions import parsing
from cohortml.operators import features as feat
from cohortml.operators import metrics, sampling
from cohortml.operators.cleaning import typed_notes
from cohortml.operators.cohort import cohort
from cohortml.operators.ordering import global_rank, running_totals
from cohortml.sources.csv import load_csv_table, table_name_from_path
from cohortml.sources.tables import raw_stays
from cohortml.streaming import merge

STAYS_CSV = """icustay_id,subject_id,gender,hospital_expire_flg,icustay_intime,icustay_outtime,icustay_admit_age,sapsi_first,sapsi_min,sapsi_max,sofa_first,sofa_min,sofa_max
s01,p1,F,N,2010-01-01 08:00:00,2010-01-03 08:00:00,60,10,8,12,4,2,5
s02,p1,F,Y,2011-01-01 08:00:00,2011-01-05 08:00:00,61,20,18,25,9,7,12
s03,p2,M,N,2010-02-30 00:00:00,2010-03-04 00:00:00,45,8,6,9,2,1,3
s04,p2,M,Y,2012-03-01 00:00:00,2012-03-02 00:00:00,47,,15,22,8,6,10
s05,p3,,y,2010-5-1 2:00:00,2010-05-04 12:00:00,70.5,14,n/a,16,5,3,
s06,p4,f,N,2010-07-01 00:00:00,2010-07-02 00:00:00,30,5,5,7,1,0,2
s07,p4,f,Y,2010-07-01 00:00:00,2010-07-09 00:00:00,30,22,19,28,11,9,14
s08,p5,F,N,2010-09-01 00:00:00,2010-09-02 00:00:00,55,12,10,13,-999999,2,4
s09,p6,M,N,2682-09-07 18:03:00 EST,2682-09-12 19:45:00 EST,80,1e1, 9 ,11,3,3,4
"""

NOTES_CSV = '''subject_id,hadm_id,charttime,text
p1,h1,2011/01/01 09:30,Pain fever pain
p2,h2,2010/3/1 7:05,fever cough
p9,h9,2682/09/07 00:00,"pain, ""ache"""
p3,h3,not a date,
p3,h3,2010/05/02 10:00," "
'''


def _csv(spark, content: str, multi_line: bool = False, name: str = "t"):
    folder = tempfile.mkdtemp()
    path = os.path.join(folder, "data.csv")
    with io.open(path, "w", encoding="utf-8") as f:
        f.write(content)
    return load_csv_table(spark, path, name, multi_line=multi_line)


def test_cohort_of_hand_stays(spark):
    c = cohort(_csv(spark, STAYS_CSV)).orderBy("patient_id").collect()
    assert [(r["patient_id"], r["stay_id"]) for r in c] == [
        ("p1", "s02"), ("p2", "s03"), ("p3", "s05"), ("p4", "s07"), ("p6", "s09")
    ]
    by = {r["patient_id"]: r for r in c}
    assert by["p2"]["intime"] == datetime.datetime(2010, 3, 2, 0, 0)
    assert by["p3"]["intime"] == datetime.datetime(2010, 5, 1, 2, 0)
    assert by["p3"]["sapsi_min"] == -999999.0 and by["p3"]["sofa_max"] == -999999.0
    assert by["p6"]["intime"] == datetime.datetime(2682, 9, 7, 18, 3)
    assert (by["p6"]["sapsi_first"], by["p6"]["sapsi_min"]) == (10.0, 9.0)
    vectors = {r["patient_id"]: r for r in feat.cohort_vectors(cohort(_csv(spark, STAYS_CSV))).collect()}
    assert vectors["p1"]["label"] == 1.0 and vectors["p3"]["label"] == 0.0
    assert vectors["p3"]["features"][1] == 1.0 and vectors["p1"]["features"][1] == 0.0
    assert vectors["p4"]["features"][1] == 1.0


@pytest.mark.parametrize(
    "field,value,column",
    [("age", "old", "icustay_admit_age"), ("age", "", "icustay_admit_age"), ("intime", "unknown", "icustay_intime")],
)
def test_unreadable_strict_fields_fail_naming_the_column(spark, field, value, column):
    lines = STAYS_CSV.splitlines()
    cells = lines[8].split(",")  # s08, a stay the score filter drops
    cells[6 if field == "age" else 4] = value
    lines[8] = ",".join(cells)
    df = cohort(_csv(spark, "\n".join(lines) + "\n"))
    with pytest.raises(Exception) as err:
        df.count()
    assert column in str(err.value)


def test_hand_notes_keep_whitespace_and_skip_bad_dates_of_dropped_notes(spark):
    notes = _csv(spark, NOTES_CSV, multi_line=True).withColumn("note_id", F.monotonically_increasing_id())
    typed = typed_notes(notes).collect()
    assert len(typed) == 4
    assert sorted(r["patient_id"] for r in typed) == ["p1", "p2", "p3", "p9"]
    assert {r["charttime"] for r in typed if r["patient_id"] == "p2"} == {datetime.datetime(2010, 3, 1, 7, 5)}


def test_tied_scores_areas(spark):
    scores = spark.createDataFrame(
        [("r", 0.9, 1.0), ("r", 0.9, 0.0), ("r", 0.6, 1.0), ("r", 0.4, 0.0), ("r", 0.1, 0.0)],
        "run_id string, score double, label double",
    )
    row = metrics.curve_areas(scores).collect()[0]
    assert row["auroc"] == pytest.approx(0.75)
    assert row["aupr"] == pytest.approx(0.6666667, abs=1e-6)
    approx = metrics.approx_curve_areas(scores).collect()[0]
    assert approx["auroc"] == pytest.approx(0.75)


def test_areas_are_null_without_a_class_and_exact_for_one_score(spark):
    scores = spark.createDataFrame(
        [("a", 0.5, 1.0), ("a", 0.5, 1.0), ("b", 0.3, 0.0), ("c", 2.0, 1.0), ("c", 2.0, 0.0)],
        "run_id string, score double, label double",
    )
    got = {r["run_id"]: (r["auroc"], r["aupr"]) for r in metrics.curve_areas(scores).collect()}
    assert got["a"][0] is None and got["a"][1] == pytest.approx(1.0)
    assert got["b"] == (None, None)
    assert got["c"] == (pytest.approx(0.5), pytest.approx(0.75))
    approx = {r["run_id"]: (r["auroc"], r["aupr"]) for r in metrics.approx_curve_areas(scores).collect()}
    assert approx["c"] == got["c"] and approx["b"] == (None, None)


@pytest.mark.parametrize(
    "path,name",
    [("data/icustay_detail.csv", "icustay_detail"), ("my-file.csv", "file"), ("a.csv.gz", "gz"),
     ("A.CSV", "CSV"), ("dir/t", "t"), ("dir/", "dir/"), ("stays(1)", "stays(1)")],
)
def test_table_names_from_paths(path, name):
    assert table_name_from_path(path) == name


def test_csv_reads_empty_fields_as_empty_text(spark):
    df = _csv(spark, 'a,b\n"",x\n,"q ""y"", z"\n', name="csvcase")
    rows = sorted(tuple(r) for r in spark.table("csvcase").collect())
    assert rows == [("", 'q "y", z'), ("", "x")]
    assert df.schema.simpleString() == "struct<a:string,b:string>"


def test_running_totals_span_partitions_and_groups(spark):
    df = spark.range(0, 1000).selectExpr("CAST(id % 3 AS STRING) AS g", "id", "CAST(1 AS BIGINT) AS one")
    out = running_totals(df, [F.col("id")], ["one"], ["g"], num_partitions=7)
    got = {(r["g"], r["id"]): r["cum_one"] for r in out.collect()}
    for (g, i), c in got.items():
        assert c == i // 3 + 1
    ranked = global_rank(spark.range(0, 500).selectExpr("CAST(id AS STRING) AS k"), [F.col("k")])
    ks = sorted(str(i) for i in range(500))
    assert {r["k"]: r["rank"] for r in ranked.collect()} == {k: i for i, k in enumerate(ks)}


def test_balanced_draw_is_exact_and_independent_of_partitioning(spark):
    rows = [(f"p{i:03d}", 1.0 if i % 5 == 0 else 0.0, [float(i)]) for i in range(200)]
    df = spark.createDataFrame(rows, "patient_id string, label double, features array<double>")
    a = sorted(tuple(r) for r in sampling.balance_classes(df.repartition(1)).select("draw_id", "patient_id").collect())
    b = sorted(tuple(r) for r in sampling.balance_classes(df.repartition(7)).select("draw_id", "patient_id").collect())
    assert a == b
    assert len(a) == 80
    none = sampling.balance_classes(df.where("label = 1.0"))
    assert none.count() == 0


def test_constant_feature_scales_to_zero(spark):
    df = spark.createDataFrame([("a", [1.0, 5.0]), ("b", [3.0, 5.0])], "patient_id string, features array<double>")
    stats = feat.scaler_fit(df)
    out = {r["patient_id"]: r["features"] for r in feat.scaler_transform(df, stats).collect()}
    assert out["a"][1] == 0.0 and out["a"][0] == pytest.approx(-0.7071067811865475)


def test_raw_exports_fall_back_to_headered_csv(spark):
    folder = tempfile.mkdtemp()
    with io.open(os.path.join(folder, "icu_stays.csv"), "w", encoding="utf-8") as f:
        f.write(STAYS_CSV)
    stays = raw_stays(spark, folder)
    assert stays.count() == 9
    assert [r["patient_id"] for r in cohort(stays).orderBy("patient_id").collect()] == ["p1", "p2", "p3", "p4", "p6"]


def test_feature_names_are_compared_exactly(spark):
    rows = [("a", "hr", 1.0), ("a", "HR", 2.0), ("b", "h`r", 3.0), ("b", "hr", None)]
    vectors = feat.assemble_vectors(spark.createDataFrame(rows, "patient_id string, feature string, value double"))
    assert {r.patient_id: r.features for r in vectors.collect()} == {"a": [2.0, 0.0, 1.0], "b": [0.0, 3.0, 0.0]}


def test_constant_feature_has_no_deviation(spark):
    vectors = spark.range(0, 266, 1, 2).select(F.array(F.lit(67.532), F.col("id").cast("double")).alias("features"))
    stats = feat.scaler_fit(vectors)
    assert stats.stds[0] == 0.0 and stats.stds[1] > 0
    assert {r.features[0] for r in feat.scaler_transform(vectors, stats).collect()} == {0.0}


def test_csv_keeps_line_breaks(spark):
    df = _csv(spark, 'a,b\n"one\ntwo",x\n"q ""y""",\n', name="breaks", multi_line=True)
    assert sorted(tuple(r) for r in df.collect()) == [("one\ntwo", "x"), ('q "y"', "")]


def test_numbers_may_be_padded_with_any_white_space(spark):
    df = spark.createDataFrame([("\t9\n",), ("67\t",)], "v string")
    assert [r[0] for r in df.select(parsing.strict_decimal("v", "v")).collect()] == [9.0, 67.0]


def test_half_written_merge_is_ignored(spark, sf001, tmp_path):
    table = str(tmp_path / "cohort")
    merged = merge.merge_delivery(spark, table, raw_stays(spark, sf001))
    want = merged.count()
    merged.limit(5).write.parquet(f"{table}/version-2-interrupted")
    assert merge.read_cohort(spark, table).count() == want
    assert merge.merge_delivery(spark, table, raw_stays(spark, sf001)).count() == want
