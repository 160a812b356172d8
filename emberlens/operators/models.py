"""Class-weighted MLlib classifiers and scoring.

Every model trains on Spark: logistic regression with L-BFGS, decision trees
and random forests with MLlib's distributed histogram-based tree growth.
Training rows are first given a fixed partitioning and order derived from their
content, so a seeded forest grows the same trees on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlens.operators.sampling import expand_counts, row_hashes, sample_n

# Partitions of the training rows. A seeded forest depends on it, so it is a
# parameter and never follows the cluster or the session.
TRAINING_PARTITIONS = 8
# With more training rows than this, a forest's bootstrap draws blocks of equal rows.
FOREST_ROWS = 50_000


def collapse_weighted(df: DataFrame, feature_cols: Sequence[str], label_col: str, weight_col: str) -> DataFrame:
    """One row per distinct (features, label) with the summed row weights.

    Weighted log-loss and weighted impurity are sums over rows, so logistic
    regression and decision trees fit on these rows exactly as on the full
    rows. A forest must not: its bootstrap draws training rows, see
    :func:`forest_rows`. The row count is bounded by the feature domains
    (category codes, levels, one-decimal scores), not by the table size, and
    each task combines its rows before the shuffle.
    """
    return df.groupBy(*feature_cols, label_col).agg(F.sum(weight_col).alias(weight_col))


def assemble(df: DataFrame, names: Sequence[str], out_col: str = "features") -> DataFrame:
    """Packs the feature columns, in order, into one vector column."""
    return VectorAssembler(inputCols=list(names), outputCol=out_col, handleInvalid="error").transform(df)


def stable_layout(df: DataFrame, partitions: int = TRAINING_PARTITIONS, seed: int = 42) -> DataFrame:
    """Fixes the partitioning and row order of training rows by their content,
    so seeded per-partition sampling (forest bootstraps) is reproducible on any
    cluster and with any session settings."""
    h1, h2 = row_hashes(df.columns, seed)
    keyed = df.withColumn("_o1", h1).withColumn("_o2", h2)
    return keyed.repartition(partitions, "_o1").sortWithinPartitions("_o1", "_o2").drop("_o1", "_o2")


def forest_rows(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, weight_col: str, max_rows: int = FOREST_ROWS, count_col: str | None = None
) -> DataFrame:
    """The rows that a forest's bootstrap draws from: every training row on its own or, where
    there are more than ``max_rows``, equal rows in blocks that have the weight of all their rows.

    No training row is left out. Rows that differ are never put together, so there can be
    more than ``max_rows`` blocks, but not more than the features and labels have
    combinations. With ``count_col`` each row of ``df`` stands for that many equal rows.
    """
    cols = [*feature_cols, label_col, weight_col]
    kinds = df.groupBy(*cols).agg((F.sum(count_col) if count_col else F.count("*")).alias("_n"))
    rows, different = kinds.agg(F.coalesce(F.sum("_n"), F.lit(0)), F.count("*")).first()
    if rows <= max_rows:
        return expand_counts(kinds, "_n").select(*cols)
    # Each combination has one block; the others are shared by the number of repeats.
    spare, repeats = max(0, max_rows - different), max(1, rows - different)
    so_far = F.sum(F.col("_n") - 1).over(Window.orderBy(*cols).rowsBetween(Window.unboundedPreceding, 0))
    share = lambda upto: F.floor(spare * upto / repeats)
    dealt = kinds.withColumn("_upto", so_far).withColumn("_blocks", 1 + share(F.col("_upto")) - share(F.col("_upto") - F.col("_n") + 1))
    weighted = dealt.withColumn(weight_col, F.col(weight_col) * F.col("_n") / F.col("_blocks"))
    return expand_counts(weighted.select(*cols, "_blocks"), "_blocks").select(*cols)


def fit_logistic(
    train: DataFrame,
    label_col: str,
    weight_col: str,
    c: float = 1.0,
    max_iter: int = 1000,
    tol: float = 1e-10,
    features_col: str = "features",
) -> LogisticRegressionModel:
    """Weighted logistic regression with an intercept and an L2 penalty.

    Minimises sum_i w_i * logloss_i + ||beta||^2 / (2 * c) with the intercept
    unpenalised. MLlib averages the loss over the total weight, so the penalty
    is passed as regParam = 1 / (c * sum of weights). Features are used as
    given (standardise them first).
    """
    total_w = train.agg(F.sum(weight_col)).first()[0]
    return LogisticRegression(
        featuresCol=features_col,
        labelCol=label_col,
        weightCol=weight_col,
        family="binomial",
        fitIntercept=True,
        regParam=1.0 / (c * total_w),
        elasticNetParam=0.0,
        standardization=False,
        maxIter=max_iter,
        tol=tol,
    ).fit(train)


def fit_tree(
    train: DataFrame, label_col: str, weight_col: str, max_depth: int = 6, seed: int = 42,
    max_bins: int = 128, features_col: str = "features",
) -> DecisionTreeClassificationModel:
    """Weighted Gini decision tree; ``max_bins`` keeps every distinct value of
    a score with one decimal as a split candidate."""
    return DecisionTreeClassifier(
        featuresCol=features_col,
        labelCol=label_col,
        weightCol=weight_col,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        seed=seed,
        cacheNodeIds=True,
        maxMemoryInMB=512,
    ).fit(train)


def fit_forest(
    train: DataFrame, label_col: str, weight_col: str, n_trees: int = 200, max_depth: int = 8,
    features_per_split: int = 2, seed: int = 42, max_bins: int = 128, features_col: str = "features",
) -> RandomForestClassificationModel:
    """Weighted bootstrap forest trying ``features_per_split`` features at each
    split; probabilities average the trees' class frequencies."""
    return RandomForestClassifier(
        featuresCol=features_col,
        labelCol=label_col,
        weightCol=weight_col,
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        featureSubsetStrategy=str(features_per_split),
        bootstrap=True,
        subsamplingRate=1.0,
        impurity="gini",
        seed=seed,
        cacheNodeIds=True,
        checkpointInterval=10,
        maxMemoryInMB=1024,
    ).fit(train)


def score(model, df: DataFrame, prob_col: str = "probability_1", pred_col: str = "predicted", threshold: float = 0.5) -> DataFrame:
    """Adds the probability of class 1 and the predicted class (1 exactly when
    the probability exceeds ``threshold``), keeping every input column."""
    out = model.transform(df)
    p = vector_to_array(F.col(model.getProbabilityCol()))[1]
    out = out.withColumn(prob_col, p)
    drop = [c for c in (model.getProbabilityCol(), model.getRawPredictionCol(), model.getPredictionCol()) if c in out.columns]
    return out.drop(*drop).withColumn(pred_col, (F.col(prob_col) > F.lit(threshold)).cast("int"))


def with_scores(rows: DataFrame, scores: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """``rows`` with the other columns of ``scores``, which has one row for each combination
    of the ``inputs``; NULL is a value like any other.

    Many people share one combination, so a model scores each of these once. Write
    ``scores`` first: a small table is then sent to the rows, which stay where they are.
    """
    keys = [F.col(c).alias(f"_in_{c}") for c in inputs]
    added = [c for c in scores.columns if c not in inputs]
    same = F.lit(True)
    for c in inputs:
        same = same & F.col(c).eqNullSafe(F.col(f"_in_{c}"))
    return rows.join(scores.select(*keys, *added), same, "left").select(*rows.columns, *added)


def feature_importance(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """(feature, importance): impurity importances summing to 1, highest
    first, ties by name."""
    values = model.featureImportances.toArray().tolist()
    rows = [(n, float(v)) for n, v in zip(names, values)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    return df.orderBy(F.desc("importance"), F.asc("feature"))


def coefficients(spark: SparkSession, model: LogisticRegressionModel, names: Sequence[str]) -> DataFrame:
    """(term, coefficient): the intercept and one coefficient per feature."""
    rows = [("intercept", float(model.intercept))]
    rows += [(n, float(v)) for n, v in zip(names, model.coefficients.toArray().tolist())]
    return spark.createDataFrame(rows, "term string, coefficient double")
