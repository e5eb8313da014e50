"""Feature preparation, classifiers and their evaluation.

The model stages take readings whose label is exactly Normal or Abnormal
and whose features are all present; the label index is pinned so that
Abnormal is 0.0 and Normal is 1.0 whatever the class balance.  Each model is
a ``Pipeline`` of a ``VectorAssembler`` (features in catalogue order), a
``StringIndexerModel`` with the pinned labels, and one Spark ML classifier,
fitted on the training rows only.  Fitting is distributed by Spark ML, which
keeps the assembled rows at hand for its own optimiser steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, MultilayerPerceptronClassifier
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlab.functions.columns import all_present, col, quoted
from sensorlab.functions.labels import CLASSES, in_classes
from sensorlab.operators import evaluation

SEED = 26
MODEL_NAMES = ("decision_tree", "linear_svm", "neural_net")


def feature_array(features: Sequence[str]):
    """The features as one ``array<double>``, in the given order."""
    return F.array(*[col(f).cast("double") for f in features])


def complete_rows(df: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """One row per key whose features are all present (not NULL, not NaN)."""
    return df.filter(all_present(features)).dropDuplicates([key])


def usable_rows(df: DataFrame, key: str, label: str, features: Sequence[str],
                classes: Sequence[str] = CLASSES) -> DataFrame:
    """Complete rows with a class label, one per key."""
    return complete_rows(df.filter(in_classes(col(label), classes)), key, features)


def assemble_features(df: DataFrame, features: Sequence[str], output: str = "features",
                      handle_invalid: str = "error") -> DataFrame:
    """Pack the features into a vector column in list order."""
    assembler = VectorAssembler(inputCols=[quoted(f) for f in features], outputCol=output,
                                handleInvalid=handle_invalid)
    return assembler.transform(df)


def label_indexer(label: str, output: str = "label", order: Sequence[str] | None = CLASSES):
    """Index labels; with ``order`` the indices are pinned, else by falling frequency."""
    if order is None:
        return StringIndexer(inputCol=label, outputCol=output, stringOrderType="frequencyDesc")
    return StringIndexerModel.from_labels(list(order), inputCol=label, outputCol=output)


def decision_tree(seed: int = SEED, **params) -> DecisionTreeClassifier:
    """Gini decision tree of depth 5 with 32 bins."""
    settings = dict(impurity="gini", maxDepth=5, maxBins=32, seed=seed)
    settings.update(params)
    return DecisionTreeClassifier(**settings)


def linear_svm(**params) -> LinearSVC:
    """Binary linear SVM: 100 iterations, no regularisation, intercept, standardised, threshold 0."""
    settings = dict(maxIter=100, regParam=0.0, fitIntercept=True, standardization=True, threshold=0.0)
    settings.update(params)
    return LinearSVC(**settings)


def neural_net(n_features: int, n_classes: int = 2, hidden: Sequence[int] = (9, 8),
               seed: int = SEED, **params) -> MultilayerPerceptronClassifier:
    """Multilayer perceptron ``n_features``-9-8-``n_classes`` trained with L-BFGS."""
    settings = dict(layers=[n_features, *hidden, n_classes], seed=seed, maxIter=100, blockSize=128,
                    solver="l-bfgs")
    settings.update(params)
    return MultilayerPerceptronClassifier(**settings)


def estimator(name: str, n_features: int):
    if name == "decision_tree":
        return decision_tree()
    if name == "linear_svm":
        return linear_svm()
    if name == "neural_net":
        return neural_net(n_features)
    raise ValueError(f"unknown model {name!r}")


def candidates(n_features: int) -> dict[str, object]:
    """The classifiers and settings that model selection compares, by name."""
    trees = {f"tree_depth_{depth}": decision_tree(maxDepth=depth) for depth in (3, 5, 10)}
    svms = {f"svm_reg_{share:g}": linear_svm(regParam=share) for share in (0.0, 0.1)}
    return {**trees, **svms, "neural_net": neural_net(n_features)}


def fit(train: DataFrame, label: str, features: Sequence[str], classifier,
        order: Sequence[str] | None = CLASSES) -> PipelineModel:
    """Fit assembler, label indexer and ``classifier`` on the training rows."""
    stages = [VectorAssembler(inputCols=[quoted(f) for f in features], outputCol="features"),
              label_indexer(label, "label", order),
              classifier.setFeaturesCol("features").setLabelCol("label")]
    return Pipeline(stages=stages).fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply a fitted pipeline; adds ``features``, ``label`` and ``prediction``."""
    return model.transform(rows)


def predict_only(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score rows that may have any label: the indexer stage is skipped."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            continue
        rows = stage.transform(rows)
    return rows


def comparison(scored: DataFrame) -> DataFrame:
    """``model, n_test, error_rate, sensitivity, specificity`` from stacked test predictions."""
    counts = evaluation.confusion_counts(scored)
    wrong = F.col("fp") + F.col("fn")
    total = wrong + F.col("tp") + F.col("tn")
    return evaluation.rates(counts.withColumns({"n_test": total, "error_rate": F.try_divide(wrong, total)}),
                            by=("model", "n_test", "error_rate"))
