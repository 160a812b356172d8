"""Risk models: encoding, split, three class-weighted classifiers, evaluation,
predictions and the high-risk watchlist.

Categories are encoded on all clean rows before the split. Rows with a NULL
designation are left out of modeling. Every run reads the employee table anew,
writes its split under the run's folder, one folder for each side, and fits the
models it needs. The six inputs have few values, so models are fitted, tested and
applied on counts of their combinations; only lists of people read the rows again. To use one set of models for several results, pass the value of
:func:`train_models` on as ``trained``.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from decimal import Decimal

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.functions.labels import binary_label
from emberlens.operators import cleaning, evaluation, features, models, quality, repair, sampling
from emberlens.plans.prepare import clean_checks, clean_rows, write_clean_table
from emberlens.schemas import (
    CATEGORICALS, CLEAN_COLUMNS, CLEAN_SCHEMA, FEATURE_COLUMNS, FEATURE_NAMES, FEATURES, MODEL_NAMES, PLACEHOLDER_ID,
    RISK_CUTOFF,
)
from emberlens.session import new_run_dir
from emberlens.sources import csv_files, sinks

LABEL = "label"
WEIGHT = "weight"
PROBABILITY = "burnout_probability"
PREDICTED = "predicted_risk"
# Feature value columns paired with their source columns.
FEATURE_SOURCES = tuple(zip(FEATURE_COLUMNS, (src for _, src in FEATURES)))
COLUMN_OF = dict(zip(FEATURE_NAMES, FEATURE_COLUMNS))
INPUTS = tuple(source for _, source in FEATURE_SOURCES)
N_ROWS = "n_rows"
WATCHLIST_RECORD = (
    "employee_id", "gender", "company_type", "wfh_setup_available", "designation",
    "resource_allocation", "mental_fatigue_score", "burn_rate", "risk",
)


def labelled_clean_rows(spark: SparkSession, data_dir: str, cutoff=RISK_CUTOFF) -> DataFrame:
    """Clean rows with the 0/1 model label (1 when burn rate >= cutoff)."""
    return clean_rows(spark, data_dir, cutoff).withColumn(LABEL, binary_label("burn_rate", cutoff))


def stratified_split(spark: SparkSession, data_dir: str, test_size: float = 0.25, seed: int = 42) -> DataFrame:
    """Every clean row once with its label and 'train' or 'test'; exact sizes,
    proportions kept per label, reproducible under any partitioning."""
    return sampling.stratified_split(labelled_clean_rows(spark, data_dir), LABEL, test_size, seed)


def label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of the three text categories, fitted on all clean rows."""
    clean = clean_rows(spark, data_dir)
    encoder = features.fit_category_encoder(clean, CATEGORICALS)
    return features.category_codes(spark, clean, encoder)


def _feature_rows(spark: SparkSession, data_dir: str, cutoff=RISK_CUTOFF) -> tuple[DataFrame, StringIndexerModel]:
    clean = labelled_clean_rows(spark, data_dir, cutoff)
    encoder = features.fit_category_encoder(clean, CATEGORICALS)
    return features.feature_columns(clean, encoder, FEATURE_SOURCES), encoder


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean row's six features (NULL designation stays a NULL element),
    its label and its id."""
    rows, _ = _feature_rows(spark, data_dir)
    return rows.select("employee_id", F.array(*[F.col(c) for c in FEATURE_COLUMNS]).alias("features"), F.col(LABEL).cast("int").alias("label"))


def _complete_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = _feature_rows(spark, data_dir)
    return rows.dropna(subset=list(FEATURE_COLUMNS))


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population deviation and scale of each feature over complete rows."""
    return features.scaling_stats(_complete_feature_rows(spark, data_dir), FEATURE_NAMES, FEATURE_COLUMNS)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weights per label over all clean rows."""
    return features.balanced_weights(labelled_clean_rows(spark, data_dir), LABEL)


def logistic_regression_fit(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Coefficients (standardised scale) of the class-weighted, L2-penalised
    logistic regression fitted on every complete feature row."""
    clean = labelled_clean_rows(spark, data_dir)
    encoder = features.fit_category_encoder(clean, CATEGORICALS)
    counts = input_counts(clean, encoder).dropna(subset=list(FEATURE_COLUMNS))
    scaling = features.counted_scaling(counts, FEATURE_COLUMNS, N_ROWS)
    weights = {r["label"]: r["weight"] for r in features.balanced_weights(counts, LABEL, N_ROWS).collect()}
    weighted = features.with_weights(counts, LABEL, weights, WEIGHT).withColumn(WEIGHT, F.col(WEIGHT) * F.col(N_ROWS))
    weighted = models.collapse_weighted(weighted, FEATURE_COLUMNS, LABEL, WEIGHT)
    train = models.stable_layout(models.assemble(features.standardize(weighted, scaling), FEATURE_COLUMNS))
    return models.coefficients(spark, models.fit_logistic(train, LABEL, WEIGHT, c=c), FEATURE_NAMES)


# ------------------------------------------------------------------ the models

def input_counts(rows: DataFrame, encoder: StringIndexerModel, *by: str) -> DataFrame:
    """How many labelled rows have each combination of model inputs, label and ``by``,
    with the feature columns. Written once; its size follows the inputs' values."""
    counts = rows.groupBy(*by, *INPUTS, LABEL).agg(F.count(F.lit(1)).alias(N_ROWS))
    return sinks.stored(features.feature_columns(counts, encoder, FEATURE_SOURCES), "input_counts")


@dataclass
class TrainedModels:
    """The written split, the :func:`input_counts` of its sides, fitted encoder and
    scaler, and the models fitted so far."""

    split: DataFrame
    counts: DataFrame
    encoder: StringIndexerModel
    scaling: dict
    weights: dict
    names: tuple[str, ...] = FEATURE_NAMES
    seed: int = 42
    fitted: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """Feature columns of the chosen features, in order."""
        return [COLUMN_OF[n] for n in self.names]

    def counted(self, part: str) -> DataFrame:
        """The input counts of one side of the split with the class weight of one row."""
        return features.with_weights(self.counts.where(F.col("split") == part), LABEL, self.weights, WEIGHT)

    def model(self, name: str):
        """The fitted model of that name, fitted on first use."""
        if name not in self.fitted:
            train, columns = self.counted("train"), self.columns
            if name == "Random Forest":
                rows = sinks.stored(models.forest_rows(train, columns, LABEL, WEIGHT, count_col=N_ROWS), "forest_rows")
                rows = models.stable_layout(models.assemble(rows, columns))
                self.fitted[name] = models.fit_forest(rows, LABEL, WEIGHT, n_trees=200, max_depth=8, features_per_split=2, seed=self.seed)
                return self.fitted[name]
            rows = models.collapse_weighted(train.withColumn(WEIGHT, F.col(WEIGHT) * F.col(N_ROWS)), columns, LABEL, WEIGHT)
            if name == "Logistic Regression":
                rows = models.stable_layout(models.assemble(features.standardize(rows, self.scaling), columns))
                self.fitted[name] = models.fit_logistic(rows, LABEL, WEIGHT, c=1.0, max_iter=1000)
            elif name == "Decision Tree":
                self.fitted[name] = models.fit_tree(models.stable_layout(models.assemble(rows, columns)), LABEL, WEIGHT, max_depth=6, seed=self.seed)
            else:
                raise ValueError(f"unknown model {name!r}; choose one of {MODEL_NAMES}")
        return self.fitted[name]

    def fit_all(self, names=MODEL_NAMES) -> None:
        """Fits the named models concurrently: each fit is its own series of
        Spark jobs, so a small fit no longer leaves the cluster idle."""
        todo = [n for n in names if n not in self.fitted]
        if len(todo) <= 1:
            for n in todo:
                self.model(n)
            return
        with ThreadPoolExecutor(max_workers=len(todo)) as pool:
            for future in [pool.submit(self.model, n) for n in todo]:
                future.result()

    def test_counts(self, name: str) -> DataFrame:
        """How many test rows have each combination of inputs and label, with the
        probability of High Risk and the predicted class."""
        test = self.counted("test")
        if name == "Logistic Regression":
            test = features.standardize(test, self.scaling)
        scored = models.score(self.model(name), models.assemble(test, self.columns), PROBABILITY, PREDICTED)
        return sinks.stored(scored.select(*INPUTS, LABEL, N_ROWS, PROBABILITY, PREDICTED), "test_counts")

    def test_scores(self, name: str) -> DataFrame:
        """Test rows with every clean column, the label, the probability of
        High Risk and the predicted class."""
        scores = self.test_counts(name).select(*INPUTS, PROBABILITY, PREDICTED).distinct()
        test = self.split.where(F.col("split") == "test").select(*CLEAN_COLUMNS, LABEL)
        return models.with_scores(test, scores, INPUTS)


def train_models(
    spark: SparkSession, data_dir: str, cutoff=RISK_CUTOFF, test_size: float = 0.25, seed: int = 42,
    feature_names: Sequence[str] = FEATURE_NAMES, out_dir: str | None = None,
) -> TrainedModels:
    """Encodes, splits and prepares training on the table as it is now; models
    are fitted on first use. ``feature_names`` chooses the inputs, ``seed`` drives
    the split and the models. The split is written to ``<out_dir>/split``."""
    unknown = set(feature_names) - set(FEATURE_NAMES)
    if unknown or not feature_names:
        raise ValueError(f"unknown features {sorted(unknown)}; choose from {FEATURE_NAMES}")
    path = f"{out_dir or new_run_dir(spark, 'train_models')}/split"
    clean = labelled_clean_rows(spark, data_dir, cutoff)
    encoder = features.fit_category_encoder(clean, CATEGORICALS)
    split = sampling.stratified_split(clean.where(F.col("designation").isNotNull()), LABEL, test_size, seed)
    split.write.mode("overwrite").partitionBy("split").parquet(path)
    split = spark.read.schema(split.schema).parquet(path)
    return prepare_training(split, input_counts(split, encoder, "split"), encoder, feature_names, seed)


def prepare_training(split: DataFrame, counts: DataFrame, encoder: StringIndexerModel, feature_names: Sequence[str] = FEATURE_NAMES, seed: int = 42) -> TrainedModels:
    """Class weights and scaling from the training side of ``split`` (labelled clean
    rows marked 'train' or 'test') and its input counts, for models that are fitted on
    first use."""
    train = counts.where(F.col("split") == "train")
    weights = {r["label"]: r["weight"] for r in features.balanced_weights(train, LABEL, N_ROWS).collect()}
    scaling = features.counted_scaling(train, [COLUMN_OF[n] for n in feature_names], N_ROWS)
    return TrainedModels(split, counts, encoder, scaling, weights, tuple(feature_names), seed)


def _model_row(trained: TrainedModels, name: str) -> DataFrame:
    scored = trained.test_counts(name)
    counts = evaluation.confusion_counts(scored, LABEL, PREDICTED, N_ROWS)
    metrics = evaluation.metrics_from_counts(counts, 4)
    auc = evaluation.roc_auc(scored, LABEL, PROBABILITY, places=4, count_col=N_ROWS).scalar()
    return metrics.select(F.lit(name).alias("model"), "accuracy", "precision", "recall", "f1", auc.alias("roc_auc"))


def model_comparison(spark: SparkSession, data_dir: str, trained: TrainedModels | None = None) -> DataFrame:
    """Test metrics of logistic regression, the depth-6 tree and the forest."""
    trained = trained or train_models(spark, data_dir)
    trained.fit_all(MODEL_NAMES)
    out = None
    for name in MODEL_NAMES:
        row = _model_row(trained, name)
        out = row if out is None else out.unionByName(row)
    return out


def cross_validate_models(spark: SparkSession, data_dir: str, out_dir: str | None = None, folds: int = 4, seed: int = 42) -> DataFrame:
    """The test metrics of all three models for each of ``folds`` folds, tested by models
    trained on the others, to show how much they vary.

    All rows of an employee are in one fold, so every test is on people the models have
    never seen; rows without a usable id stand alone. ``<out_dir>/folds`` holds every
    modeled row with its fold.
    """
    path = f"{out_dir or new_run_dir(spark, 'cross_validate_models')}/folds"
    clean = labelled_clean_rows(spark, data_dir)
    encoder = features.fit_category_encoder(clean, CATEGORICALS)
    employee = repair.repaired_id("employee_id")
    rows = clean.where(F.col("designation").isNotNull()).withColumn("employee", F.when(employee != PLACEHOLDER_ID, employee))
    sinks.replace_table(sampling.balanced_folds(rows, "employee", LABEL, folds, seed), path)
    rows = spark.read.parquet(path)
    counts = input_counts(rows, encoder, "fold")

    def results(fold: int) -> list[DataFrame]:
        side = F.when(F.col("fold") == fold, "test").otherwise("train")
        trained = prepare_training(rows.drop("employee").withColumn("split", side), counts.withColumn("split", side), encoder, seed=seed)
        trained.fit_all(MODEL_NAMES)
        size = trained.counted("test").agg(*[evaluation.rows_where(x, N_ROWS) for x in (F.lit(True), F.col(LABEL) == 1)]).first()
        metrics = ("accuracy", "precision", "recall", "f1", "roc_auc")
        return [_model_row(trained, name).select("model", F.lit(fold).alias("fold"), F.lit(size[0]).alias("n_test"), F.lit(size[1]).alias("n_high_risk"), *metrics) for name in MODEL_NAMES]

    # The fits are small, so those of all folds share the cluster.
    with ThreadPoolExecutor(max_workers=folds) as pool:
        return cleaning.stack_rows(*[row for rows_of_fold in pool.map(results, range(1, folds + 1)) for row in rows_of_fold])


def _predictions(trained: TrainedModels, name: str) -> DataFrame:
    return evaluation.prediction_table(trained.test_scores(name), "employee_id", LABEL, PREDICTED, PROBABILITY)


def _watchlist(trained: TrainedModels, name: str) -> DataFrame:
    return evaluation.watchlist(trained.test_scores(name), WATCHLIST_RECORD, LABEL, PREDICTED, PROBABILITY)


def forest_predictions_export(spark: SparkSession, data_dir: str, out_dir: str | None = None, trained: TrainedModels | None = None) -> DataFrame:
    """One row per test row with actual and predicted class and the forest's
    probability; written as CSV with a header."""
    out_dir = out_dir or new_run_dir(spark, "forest_predictions_export")
    predictions = _predictions(trained or train_models(spark, data_dir), "Random Forest")
    csv_files.write_csv(predictions, f"{out_dir}/predictions_csv")
    return predictions


def high_risk_watchlist(spark: SparkSession, data_dir: str, out_dir: str | None = None, trained: TrainedModels | None = None) -> DataFrame:
    """Test employees the forest flags, most probable first, with their record
    and scores; written as CSV in that order."""
    out_dir = out_dir or new_run_dir(spark, "high_risk_watchlist")
    rows = _watchlist(trained or train_models(spark, data_dir), "Random Forest")
    csv_files.write_csv(rows, f"{out_dir}/watchlist_csv")
    return rows


def forest_feature_importance(spark: SparkSession, data_dir: str, trained: TrainedModels | None = None) -> DataFrame:
    """The forest's impurity importance per feature, highest first."""
    forest = (trained or train_models(spark, data_dir)).model("Random Forest")
    return models.feature_importance(spark, forest, FEATURE_NAMES)


def forest_confusion_matrix(spark: SparkSession, data_dir: str, trained: TrainedModels | None = None) -> DataFrame:
    """Confusion counts of the forest on the test split."""
    scored = (trained or train_models(spark, data_dir)).test_scores("Random Forest")
    return evaluation.confusion_matrix(scored, LABEL, PREDICTED)


def prediction_summary(spark: SparkSession, data_dir: str, trained: TrainedModels | None = None) -> DataFrame:
    """Headline figures of the risk-prediction page for the forest."""
    from emberlens.operators.reports import prediction_summary as summary

    scored = (trained or train_models(spark, data_dir)).test_scores("Random Forest")
    return summary(scored, LABEL, PREDICTED)


def forest_threshold_sweep(spark: SparkSession, data_dir: str, thresholds=(0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9), trained: TrainedModels | None = None) -> DataFrame:
    """How many test employees the forest would flag, and with what precision
    and recall, at each probability cutoff: for sizing the watchlist."""
    scored = (trained or train_models(spark, data_dir)).test_scores("Random Forest")
    return evaluation.threshold_sweep(scored, LABEL, PROBABILITY, thresholds)


def prediction_preview(spark: SparkSession, data_dir: str, n: int = 5, trained: TrainedModels | None = None) -> DataFrame:
    """The first ``n`` rows of the forest's predictions, by employee id."""
    return sampling.head(_predictions(trained or train_models(spark, data_dir), "Random Forest"), "employee_id", n)


def forest_without_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the forest treats each gender, with gender among its inputs and without.

    Both forests share the split, the rows and all settings. Per model and stored
    gender: test rows, how many are high risk, flagged, and both, with precision
    and recall (0 where nothing is flagged or high risk).
    """
    full = train_models(spark, data_dir)
    names = tuple(n for n in full.names if COLUMN_OF[n] != COLUMN_OF["Gender"])
    less = replace(full, names=names, fitted={})
    out = None
    for name, trained in (("with gender", full), ("without gender", less)):
        actual, flagged = F.col(LABEL) == 1, F.col(PREDICTED) == 1
        groups = {"n_test": F.lit(True), "n_high_risk": actual, "n_flagged": flagged, "n_hit": actual & flagged}
        counts = trained.test_counts("Random Forest").groupBy("gender").agg(*[evaluation.rows_where(x, N_ROWS).alias(c) for c, x in groups.items()])
        share = lambda of: F.when(F.col(of) > 0, F.col("n_hit") / F.col(of)).otherwise(0.0)
        rows = counts.select(F.lit(name).alias("model"), "*", share("n_flagged").alias("precision"), share("n_high_risk").alias("recall"))
        out = rows if out is None else out.unionByName(rows)
    return out


def raw_to_watchlist(
    spark: SparkSession,
    data_dir: str,
    model: str = "Random Forest",
    cutoff: float | str | Decimal = RISK_CUTOFF,
    test_size: float = 0.25,
    seed: int = 42,
    feature_names: Sequence[str] = FEATURE_NAMES,
    enforce_checks: bool = True,
    out_dir: str | None = None,
) -> DataFrame:
    """From the raw table to the watchlist of the chosen model in one call.

    Writes, under ``out_dir``: the clean table and its CSV export, the check
    report, the model comparison, the feature importances (coefficients for
    logistic regression), the predictions CSV and the watchlist CSV.
    ``feature_names`` chooses the models' inputs, for example all but gender.
    A failed check stops the run after the report is written; with
    ``enforce_checks=False`` failures are only reported.
    """
    if model not in MODEL_NAMES:
        raise ValueError(f"unknown model {model!r}; choose one of {MODEL_NAMES}")
    out_dir = out_dir or new_run_dir(spark, "raw_to_watchlist")
    outputs = write_clean_table(clean_rows(spark, data_dir, cutoff), out_dir)
    exported = csv_files.read_csv(spark, outputs.csv, CLEAN_SCHEMA)
    sinks.replace_table(clean_checks(exported), f"{out_dir}/checks")
    if enforce_checks:
        quality.raise_on_failures(spark.read.parquet(f"{out_dir}/checks"))
    trained = train_models(spark, data_dir, cutoff, test_size, seed, feature_names, out_dir)
    trained.fit_all(MODEL_NAMES)
    comparison = None
    for name in MODEL_NAMES:
        row = _model_row(trained, name)
        comparison = row if comparison is None else comparison.unionByName(row)
    chosen = trained.model(model)
    if model == "Logistic Regression":
        explain, explain_dir = models.coefficients(spark, chosen, trained.names), "coefficients"
    else:
        explain, explain_dir = models.feature_importance(spark, chosen, trained.names), "feature_importance"
    rows = _watchlist(trained, model)
    sinks.run_concurrently([
        lambda: sinks.replace_table(comparison, f"{out_dir}/model_comparison"),
        lambda: sinks.replace_table(explain, f"{out_dir}/{explain_dir}"),
        lambda: csv_files.write_csv(_predictions(trained, model), f"{out_dir}/predictions_csv"),
        lambda: csv_files.write_csv(rows, f"{out_dir}/watchlist_csv"),
    ])
    return rows


_CLEAN_SQL = """(SELECT * FROM burnout_raw WHERE burn_rate IS NOT NULL AND resource_allocation IS NOT NULL
             AND mental_fatigue_score IS NOT NULL)"""

_CODES_SQL = f"""
WITH c AS {_CLEAN_SQL},
codes AS (
  SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value ASC NULLS LAST) - 1)::INTEGER AS code
  FROM (SELECT DISTINCT 'gender' AS column_name, gender AS value FROM c
        UNION SELECT DISTINCT 'company_type', company_type FROM c
        UNION SELECT DISTINCT 'wfh_setup_available', wfh_setup_available FROM c)
),
f AS (
  SELECT c.employee_id, g.code::DOUBLE AS x1, k.code::DOUBLE AS x2, w.code::DOUBLE AS x3,
         c.designation::DOUBLE AS x4, c.resource_allocation::DOUBLE AS x5, c.mental_fatigue_score::DOUBLE AS x6,
         CASE WHEN c.burn_rate >= 0.70 THEN 1 ELSE 0 END AS label
  FROM c
  JOIN codes g ON g.column_name = 'gender' AND g.value IS NOT DISTINCT FROM c.gender
  JOIN codes k ON k.column_name = 'company_type' AND k.value IS NOT DISTINCT FROM c.company_type
  JOIN codes w ON w.column_name = 'wfh_setup_available' AND w.value IS NOT DISTINCT FROM c.wfh_setup_available
)
"""

LABEL_ENCODING_SQL = _CODES_SQL + "SELECT column_name, value, code FROM codes"

FEATURE_VECTORS_SQL = _CODES_SQL + "SELECT employee_id, [x1, x2, x3, x4, x5, x6] AS features, label FROM f"

FEATURE_SCALING_STATS_SQL = _CODES_SQL + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS feature, avg({x}) AS mean, stddev_pop({x}) AS stddev, "
    f"CASE WHEN stddev_pop({x}) = 0 THEN 1.0 ELSE stddev_pop({x}) END AS scale FROM f WHERE x4 IS NOT NULL"
    for name, x in zip(FEATURE_NAMES, ("x1", "x2", "x3", "x4", "x5", "x6"))
)

BALANCED_CLASS_WEIGHTS_SQL = f"""
SELECT label, count(*) AS n,
       (sum(count(*)) OVER ())::DOUBLE / ((count(*) OVER ()) * count(*)) AS weight
FROM (SELECT CASE WHEN burn_rate >= 0.70 THEN 1 ELSE 0 END AS label FROM {_CLEAN_SQL})
GROUP BY label
"""
