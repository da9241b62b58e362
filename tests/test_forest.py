"""The forest's vote count agrees with its own trees, and the forest learns something."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from cohortml.operators import forest, metrics, sampling
from cohortml.sources.tables import read_table


def test_votes_match_per_tree_predictions_and_quality(spark, sf01):
    examples = read_table(spark, sf01, "labeled_points")
    tagged = sampling.train_test_split(examples)
    train = tagged.where("part = 'train'").drop("part")
    test = tagged.where("part = 'test'").drop("part")
    model = forest.train_forest(train, num_trees=25)
    assert model.getNumTrees == 25
    assert all(t.depth <= 4 for t in model.trees)
    leaves = forest.leaf_classes(model)
    data = test.select("patient_id", array_to_vector("features").alias("_x"))
    m = model.copy()
    m.setFeaturesCol("_x").setLeafCol("_leaf")
    leaf_rows = {r["patient_id"]: r["l"] for r in m.transform(data).select("patient_id", vector_to_array("_leaf").alias("l")).collect()}
    for i, tree in enumerate(model.trees[:5]):
        t = tree.copy()
        t.setFeaturesCol("_x").setPredictionCol("_p")
        for r in t.transform(data).select("patient_id", "_p").collect():
            assert leaves[i][int(leaf_rows[r["patient_id"]][i])] == r["_p"]
    scored = forest.score_forest(model, test, sizes=(1, 10))
    for r in scored.collect():
        first = [sum(leaves[i][int(leaf_rows[r["patient_id"]][i])] for i in range(n)) for n in (1, 10)]
        assert r["scores"] == [float(2 * v > n) for v, n in zip(first, (1, 10))]
        votes = sum(leaves[i][int(leaf_rows[r["patient_id"]][i])] for i in range(25))
        assert r["score"] == (1.0 if votes * 2 > 25 else 0.0)
        assert 0.0 <= r["probability"] <= 1.0
    prob_auc = metrics.curve_areas(
        scored.select(F.lit("p").alias("run_id"), F.col("probability").alias("score"), "label")
    ).collect()[0]["auroc"]
    assert prob_auc > 0.7


def test_forest_does_not_depend_on_input_partitioning(spark, sf01):
    examples = read_table(spark, sf01, "labeled_points")
    a = forest.train_forest(examples.repartition(3), num_trees=5)
    b = forest.train_forest(examples.repartition(5).orderBy(F.rand(1)), num_trees=5)
    assert a.toDebugString.split("\n", 1)[1] == b.toDebugString.split("\n", 1)[1]
