import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from murmur.operators.sparse_tree import fit_sparse_tree


def _rows(n, dims, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        weights = {d: rng.choice([0.25, 0.5, rng.random() + 0.01]) for d in rng.sample(range(dims), rng.randint(0, 6))}
        rows.append((Vectors.sparse(dims, weights), float(weights.get(3, 0) + weights.get(5, 0) > 0.4 or rng.random() < 0.2)))
    return rows


@pytest.mark.parametrize("options", [{"maxDepth": 4}, {"maxDepth": 12, "impurity": "entropy", "minInstancesPerNode": 5},
                                     {"maxDepth": 6, "minWeightFractionPerNode": 0.05, "minInfoGain": 0.002}])
def test_sparse_tree_agrees_with_mllib(spark, tmp_path, options):
    data = spark.createDataFrame(_rows(700, 20, 5), ["features", "label"]).persist()
    settings = DecisionTreeClassifier(seed=1, **options)
    share = vector_to_array(F.col("probability"))[1]
    want = [r[0] for r in settings.fit(data).transform(data).select(share).collect()]
    model = PipelineModel([fit_sparse_tree(data, 700, settings)])
    assert np.allclose([r[0] for r in model.transform(data).select(share).collect()], want)
    assert len(set(want)) > 1
    model.write().save(str(tmp_path / "tree"))
    again = PipelineModel.load(str(tmp_path / "tree")).transform(data)
    assert np.allclose([r[0] for r in again.select(share).collect()], want)


def test_sparse_tree_takes_a_million_dimensions(spark):
    rows = [(Vectors.sparse(1_000_000, {i: 0.5, 999_000 + i % 2: 0.5}), float(i % 2)) for i in range(400)]
    data = spark.createDataFrame(rows, ["features", "label"])
    scored = fit_sparse_tree(data, 400, DecisionTreeClassifier(maxDepth=30)).transform(data)
    assert scored.filter(vector_to_array("probability")[1] != F.col("label")).isEmpty()


def test_sparse_tree_of_one_class_is_a_leaf(spark):
    data = spark.createDataFrame([(Vectors.sparse(3, {0: 1.0}), 1.0), (Vectors.sparse(3, {}), 1.0)], ["features", "label"])
    scored = fit_sparse_tree(data, 2, DecisionTreeClassifier()).transform(data)
    assert [r.probability.toArray().tolist() for r in scored.collect()] == [[0.0, 1.0]] * 2
