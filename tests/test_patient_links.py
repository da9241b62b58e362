"""Estimated patient links against exact sets, delivery by delivery."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortml.operators.patient_links import add_summaries, patient_links, summarize_deliveries


def test_links_follow_the_deliveries(spark, tmp_path):
    # Made-up exports: patients up to 60,000, notes in deliveries 1 to 3, stays in 1, 3 and 4.
    notes = spark.range(120_000).select(
        (F.col("id") % 60_000).cast("string").alias("subject_id"),
        F.when(F.col("id") % 10 == 0, F.lit("")).otherwise(F.lit("text")).alias("text"),
        (1 + F.col("id") % 3).alias("delivery"),
    )
    stays = spark.range(80_000).select(
        (F.col("id") + 20_000).cast("string").alias("subject_id"),
        F.when(F.col("id") % 7 == 0, F.lit("n/a")).otherwise(F.lit(" 9 ")).alias("sapsi_first"),
        F.lit("1e1").alias("sofa_first"),
        F.element_at(F.array(F.lit(1), F.lit(3), F.lit(4)), (1 + F.col("id") % 3).cast("int")).alias("delivery"),
    )
    path = str(tmp_path / "summaries")
    for d in (1, 2, 3, 4, 2):  # the second delivery comes twice
        add_summaries(summarize_deliveries(notes.where(F.col("delivery") == d), stays.where(F.col("delivery") == d)), path)
    got = {r.delivery: r[1:] for r in patient_links(spark, path, 5).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    for d in got:
        noted = {str(i % 60_000) for i in range(120_000) if i % 10 and 1 + i % 3 <= d}
        stayed = {str(i + 20_000) for i in range(80_000) if i % 7 and (1, 3, 4)[i % 3] <= d}
        for value, want, scale in zip(got[d], (noted, stayed, noted - stayed), (noted, stayed, noted | stayed)):
            assert abs(value - len(want)) <= 0.05 * len(scale)
    assert spark.read.parquet(path).select(F.max(F.length("noted"))).first()[0] < 200_000


def test_empty_exports(spark, tmp_path):
    notes = spark.createDataFrame([], "subject_id string, text string, delivery int")
    stays = spark.createDataFrame([], "subject_id string, sapsi_first string, sofa_first string, delivery int")
    add_summaries(summarize_deliveries(notes, stays), str(tmp_path / "s"))
    assert [tuple(r) for r in patient_links(spark, str(tmp_path / "s"), 1).collect()] == [(1, 0, 0, 0)]
