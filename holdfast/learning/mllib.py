"""Fit individual models with fixed hyperparameters using Spark MLlib.

Trees and forests are fitted as regressors on the 0/1 label. This selects the same splits as the
Gini criterion and makes each leaf predict its churn rate. MLlib's classifiers instead merge sibling
leaves that predict the same class, which coarsens the probability estimates.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.util import MLWritable
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from holdfast.learning.examples import TrainingSet
from holdfast.learning.model import (
    BOOSTED_TREES,
    DECISION_TREE,
    MAX_NODES,
    RANDOM_FOREST,
    Model,
)
from holdfast.learning.trees import Node, build_tree
from holdfast.runtime import cached, collect_bounded, temporary_folder

# Number of quantile bins per feature that MLlib uses to find candidate splits.
DEFAULT_BINS = 64


def fit_decision_tree(
    training_set: TrainingSet,
    max_depth: int = 7,
    min_leaf: int = 5,
    bins: int = DEFAULT_BINS,
) -> Model:
    """Fit a single decision tree on all training rows and features."""
    tree = RandomForestRegressor(
        numTrees=1,
        bootstrap=False,
        featureSubsetStrategy="all",
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf,
    )
    return _fit(DECISION_TREE, tree.setMaxBins(bins), training_set)


def fit_random_forest(
    training_set: TrainingSet,
    n_estimators: int = 25,
    max_depth: int = 9,
    min_leaf: int = 1,
    max_features: str = "sqrt",
    bins: int = DEFAULT_BINS,
) -> Model:
    """Fit a random forest using bootstrap samples and a random feature subset at each split."""
    forest = RandomForestRegressor(
        numTrees=n_estimators,
        featureSubsetStrategy=max_features,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf,
    )
    return _fit(RANDOM_FOREST, forest.setMaxBins(bins), training_set)


def fit_boosted_trees(
    training_set: TrainingSet,
    n_estimators: int = 20,
    max_depth: int = 4,
    eta: float = 0.3,
    bins: int = DEFAULT_BINS,
) -> Model:
    """Fit gradient-boosted trees with logistic loss and learning rate `eta`."""
    gbt = GBTClassifier(maxIter=n_estimators, maxDepth=max_depth, stepSize=eta)
    return _fit(BOOSTED_TREES, gbt.setMaxBins(bins), training_set)


def _fit(classifier: str, estimator: Estimator, training_set: TrainingSet) -> Model:
    if training_set.split.n_train == 0:
        return Model(classifier, training_set.signature, ((Node(),),))
    features = array_to_vector(
        F.expr(f"array({', '.join(training_set.inputs)})")
    ).alias("features")
    train_df = training_set.examples().select(features, "label")
    with cached(train_df):
        mllib_model = estimator.setSeed(training_set.seed).fit(train_df)

    # MLlib stores boosted tree weights separately, and its margin is half the log-odds.
    scales = [
        2 * weight if classifier == BOOSTED_TREES else 1
        for weight in mllib_model.treeWeights
    ]
    nodes_by_tree: dict[int, dict[int, Node]] = defaultdict(dict)
    for tree_id, node_id, *split, value, gain in _extract_node_rows(
        train_df.sparkSession, mllib_model
    ):
        nodes_by_tree[tree_id][node_id] = Node(*split, value * scales[tree_id], gain)
    trees = tuple(
        build_tree(0, nodes_by_tree[tree_id].pop) for tree_id in sorted(nodes_by_tree)
    )
    return Model(classifier, training_set.signature, trees)


def _extract_node_rows(spark: SparkSession, mllib_model: MLWritable) -> list[Row]:
    """Save the model and read back its nodes, which MLlib only exposes in the saved format."""
    with temporary_folder(spark) as temp_dir:
        mllib_model.save(f"{temp_dir}/model")
        model_df = spark.read.parquet(f"{temp_dir}/model/data").selectExpr(
            "treeID", "nodeData.*"
        )
        nodes = model_df.selectExpr(
            *(
                "treeID",
                "id",
                "split.featureIndex",
                "get(split.leftCategoriesOrThreshold, 0)",
            ),
            *("leftChild", "rightChild", "prediction", "gain * rawCount"),
        )
        return collect_bounded(nodes, MAX_NODES, "nodes in one model")
