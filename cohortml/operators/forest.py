"""Random forest training and majority-vote scoring with Spark ML.

The study judges the forest on its hard class: each tree votes for the class
its leaf predicts, and the forest predicts 1 when more than half the trees do
(ties go to 0). Spark ML's own ``prediction`` averages leaf probabilities
instead, so the votes are counted here: ``leafCol`` gives each row's leaf in
every tree, and each tree's leaf classes (read from the model description,
leaves numbered left to right) become one lookup table.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_TREES = 500
MAX_DEPTH = 4
MAX_BINS = 32
SEED = 11


def train_forest(
    train: DataFrame,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    max_bins: int = MAX_BINS,
    seed: int = SEED,
    features: str = "features",
    label: str = "label",
    key: str | None = "patient_id",
    num_partitions: int | None = None,
) -> RandomForestClassificationModel:
    """Fit a Gini forest, square-root feature subsets per node, all features continuous.

    Bootstrap samples follow the seed and the order of rows in each
    partition. With ``key`` set (and present), rows are first hash-partitioned
    by it into ``num_partitions`` (default: the session's shuffle partitions)
    and sorted within each partition, so the same rows give the same forest
    however the input happened to be partitioned.
    """
    if key is not None and key in train.columns:
        n = num_partitions or int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        order = [F.col(key)] + [F.col(c) for c in ("draw_id",) if c in train.columns]
        train = train.repartition(n, F.col(key)).sortWithinPartitions(*order)
    data = train.select(array_to_vector(F.col(features)).alias("_x"), F.col(label).cast("double").alias("_y"))
    rf = RandomForestClassifier(
        featuresCol="_x",
        labelCol="_y",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        seed=seed,
    )
    return rf.fit(data)


_TREE = re.compile(r"^\s*Tree (\d+) \(weight [^)]*\):\s*$")
_PREDICT = re.compile(r"^\s*Predict: ([-+0-9.eE]+)\s*$")


def leaf_classes(model: RandomForestClassificationModel) -> list[list[float]]:
    """Each tree's leaf classes, leaves in left-to-right order."""
    trees: list[list[float]] = []
    for line in model.toDebugString.splitlines():
        if _TREE.match(line):
            trees.append([])
        else:
            m = _PREDICT.match(line)
            if m and trees:
                trees[-1].append(float(m.group(1)))
    if len(trees) != model.getNumTrees:
        raise RuntimeError("could not read the leaves of every tree")
    return trees


def tree_summary(spark, model: RandomForestClassificationModel) -> DataFrame:
    """One row per tree: ``tree, depth, nodes, leaves`` (model metadata only)."""
    leaves = leaf_classes(model)
    rows = [
        (i, int(t.depth), int(t.numNodes), len(leaves[i])) for i, t in enumerate(model.trees)
    ]
    return spark.createDataFrame(rows, "tree int, depth int, nodes int, leaves int")


def score_forest(
    model: RandomForestClassificationModel,
    examples: DataFrame,
    key: str = "patient_id",
    features: str = "features",
    sizes: Sequence[int] = (),
) -> DataFrame:
    """``(key, score, probability, label)``: hard majority vote and mean leaf probability.

    With ``sizes``, a further column ``scores`` holds the majority votes of the first so
    many trees, each a forest of its own. Votes are counted by a pandas UDF over Arrow
    batches of leaf indices: one vectorized table lookup per batch, with the leaf classes
    (a few values per tree) shipped in the closure.
    """
    classes = leaf_classes(model)
    offsets, flat = [], []
    for tree in classes:
        offsets.append(len(flat))
        flat.extend(1.0 if c >= 0.5 else 0.0 for c in tree)
    counted = np.array([*sizes, len(classes)], dtype=np.int64)
    flat_arr = np.array(flat, dtype=np.float64)
    offsets_arr = np.array(offsets, dtype=np.int64)

    @F.pandas_udf("array<double>")
    def majority_votes(leaves: pd.Series) -> pd.Series:
        if len(leaves) == 0:
            return pd.Series([], dtype="object")
        idx = np.stack(leaves.to_numpy()).astype(np.int64) + offsets_arr[None, :]
        votes = flat_arr[idx].cumsum(axis=1)[:, counted - 1]
        return pd.Series(list((votes * 2 > counted).astype(np.float64)))

    data = examples.select(
        F.col(key), F.col("label").cast("double").alias("label"), array_to_vector(F.col(features)).alias("_x")
    )
    model = model.copy()
    model.setFeaturesCol("_x").setLeafCol("_leaf").setProbabilityCol("_prob")
    model.setPredictionCol("_pred").setRawPredictionCol("_raw")
    scored = model.transform(data).withColumn("_votes", majority_votes(vector_to_array(F.col("_leaf"))))
    more = [F.slice("_votes", 1, len(sizes)).alias("scores")] if sizes else []
    return scored.select(
        F.col(key),
        F.element_at("_votes", -1).alias("score"),
        vector_to_array(F.col("_prob"))[1].alias("probability"),
        F.col("label"),
        *more,
    )
