"""Model training, scoring and evaluation on ``pyspark.ml``.

Splits and folds come from hash-uniform draws of a key, so they do not depend on
partitioning and every job agrees on them. Metrics are computed as DataFrame aggregates
(confusion counts) or with Spark's exact binary evaluator (areas under the curves with one
point per distinct score), never by collecting predictions.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import RFormula, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.numeric import hash_uniform
from cohortflow.session import shared_dir

#: Rows per partition of a small training set, and of one that fills ``TRAIN_PARTS`` partitions of that size.
#: Every stage of a fit runs a task and returns statistics of its own for each partition, so their number must
#: grow far slower than the rows.
TRAIN_ROWS, LARGE_TRAIN_ROWS, TRAIN_PARTS = 10_000, 250_000, 16


def assemble_features(cols: list[str], output: str = "features", handle_invalid: str = "keep") -> VectorAssembler:
    """Pack numeric columns into a vector. ``keep`` turns a missing value into NaN so that no
    row is dropped at scoring time; ``error`` rejects it."""
    return VectorAssembler(inputCols=cols, outputCol=output, handleInvalid=handle_invalid)


def index_label(df: DataFrame, col: str, output: str = "label") -> DataFrame:
    """A 0/1 class column as the double that learners expect. Class 0 stays 0.0 whichever classes
    are present, and nothing is fitted, so the table is not read."""
    return df.withColumn(output, F.col(col).cast("double"))


def formula_features(formula: str, features: str = "features", label: str = "label") -> RFormula:
    """R-style formula (``y ~ . - id``, ``a:b`` interactions); strings are dummy coded."""
    return RFormula(formula=formula, featuresCol=features, labelCol=label, handleInvalid="keep")


def train_test_split(df: DataFrame, train_fraction: float, seed: int, key: str | None = "id") -> tuple[DataFrame, DataFrame]:
    """Train and test parts. With a ``key``, a row's part depends only on (seed, key), so it is
    the same on every run and partitioning; without one, ``randomSplit`` is used, whose parts
    depend on the input's partitioning."""
    if key is None:
        train, test = df.randomSplit([train_fraction, 1.0 - train_fraction], seed)
        return train, test
    u = hash_uniform(seed, key)
    return df.where(u < F.lit(train_fraction)), df.where(u >= F.lit(train_fraction))


def sample_by_class(df: DataFrame, col: str, fractions: dict, seed: int, key: str | None = "id") -> DataFrame:
    """Keep each row with its class's probability: by a hash-uniform draw of (seed, key), or
    with ``sampleBy`` when there is no key."""
    if key is None:
        return df.sampleBy(col, fractions, seed)
    rate = F.lit(0.0)
    for value, frac in fractions.items():
        rate = F.when(F.col(col) == F.lit(value), F.lit(frac)).otherwise(rate)
    return df.where(hash_uniform(seed, key) < rate)


def add_folds(df: DataFrame, k: int, seed: int, key: str = "id", output: str = "fold") -> DataFrame:
    """Fold number in [0, k) from a hash-uniform draw of (seed, key)."""
    return df.withColumn(output, F.least(F.floor(hash_uniform(seed, key) * F.lit(k)).cast("int"), F.lit(k - 1)))


def train_partitions(rows: int) -> int:
    """Partitions for a training set: one for each ``TRAIN_ROWS`` rows up to ``TRAIN_PARTS``, then larger ones."""
    return max(min(rows // TRAIN_ROWS + 1, TRAIN_PARTS), rows // LARGE_TRAIN_ROWS + 1)


def balanced(df: DataFrame, key: str = "id") -> DataFrame:
    """``df`` dealt by ``key`` to ``train_partitions`` partitions and sorted by it within each.

    Tree learners draw their samples partition by partition. With the same rows in the same places
    they fit the same model, however the input was stored and however many cores there are. The result
    is checkpointed: a fit runs hundreds of short stages, and each of their tasks would otherwise carry
    and unpack the whole plan that prepared the rows.
    """
    shared_dir(df.sparkSession)
    rows = df.checkpoint()
    return rows.repartition(train_partitions(rows.count()), key).sortWithinPartitions(key).checkpoint()


def side_by_side(df: DataFrame, fits: int = 4) -> DataFrame:
    """``df`` in fewer partitions, for at least ``fits`` fits that run at once and so share the cores.

    Each of a fit's many short passes runs a task and returns statistics for every partition.
    """
    return df.coalesce(max(1, df.rdd.getNumPartitions() // fits))


def fit_pipeline(df: DataFrame, stages: list) -> PipelineModel:
    """Fit the stages on ``df``, evenly dealt out and cached for the fit's many passes."""
    train = balanced(df).persist()
    try:
        return Pipeline(stages=stages).fit(train)
    finally:
        train.unpersist()


def class_one(vector_col: str) -> F.Column:
    """Second entry of a two-class vector column (the score or probability of class 1)."""
    return vector_to_array(F.col(vector_col))[1]


def score(model: PipelineModel, df: DataFrame, keep: list[str], probability: bool = True) -> DataFrame:
    """Apply a fitted pipeline: ``keep`` columns, prediction, raw score of class 1 and, when
    the model has one, the probability of class 1."""
    out = model.transform(df)
    cols = [*keep, F.col("prediction"), class_one("rawPrediction").alias("raw_score")]
    if probability:
        cols.append(class_one("probability").alias("probability"))
    return out.select(*cols)


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts for every (label, prediction) in {0, 1} x {0, 1}, zero-filled, from one aggregate."""
    cells = {f"{a}_{p}": (F.col(label) == a) & (F.col(prediction) == p) for a in (0, 1) for p in (0, 1)}
    wide = scored.agg(*[F.count_if(cond).alias(name) for name, cond in cells.items()])
    long = wide.unpivot([], list(cells), "cell", "n")
    return long.select(
        F.substring("cell", 1, 1).cast("int").alias("label"),
        F.substring("cell", 3, 1).cast("int").alias("prediction"),
        "n",
    )


def class_metrics(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and false-positive rate per class, and overall accuracy.

    Each class is treated as positive in turn; a metric is null when its denominator is 0.
    """
    def cell(a, p):
        return F.sum(F.when((F.col("label") == a) & (F.col("prediction") == p), F.col("n")).otherwise(0))

    wide = confusion.agg(cell(0, 0).alias("tn"), cell(0, 1).alias("fp"), cell(1, 0).alias("fn"), cell(1, 1).alias("tp"))
    rows = []
    for positive in (0, 1):
        tp, fp, fn, tn = ("tp", "fp", "fn", "tn") if positive == 1 else ("tn", "fn", "fp", "tp")
        precision = F.try_divide(F.col(tp).cast("double"), F.col(tp) + F.col(fp))
        recall = F.try_divide(F.col(tp).cast("double"), F.col(tp) + F.col(fn))
        rows.append(
            wide.select(
                F.lit(positive).alias("label"),
                precision.alias("precision"),
                recall.alias("recall"),
                F.try_divide(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
                F.try_divide(F.col(fp).cast("double"), F.col(fp) + F.col(tn)).alias("fpr"),
                F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")).alias("accuracy"),
            )
        )
    return rows[0].unionByName(rows[1])


def area_under(scored: DataFrame, score_col: str, label: str = "label", metric: str = "areaUnderROC") -> float | None:
    """Exact area (trapezoids over one point per distinct score); None when a class is absent."""
    counts = scored.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    if not counts["p"] or not counts["n"]:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label, metricName=metric, numBins=0)
    return float(evaluator.evaluate(scored.select(F.col(score_col).cast("double"), F.col(label).cast("double"))))


def areas_under(scored: DataFrame, score_cols: list[str], label: str = "label") -> list[float | None]:
    """Exact ROC area of every score column, from one pass over ``scored``; None when a class is absent.

    The area is the share of (case, other) pairs in which the case has the higher score, ties counting
    half. Equal scores are counted first and the counts sorted across partitions; each partition returns
    its pairs and totals, which are all that the areas need.
    """
    scores = F.posexplode(F.array(*[F.col(c).cast("double") for c in score_cols])).alias("which", "score")
    cases, others = F.count_if(F.col("label") == 1).alias("cases"), F.count_if(F.col("label") == 0).alias("others")
    counts = scored.select(F.col(label).alias("label"), scores).groupBy("which", "score").agg(cases, others)
    ordered = counts.repartitionByRange("which", "score").sortWithinPartitions("which", "score")

    def tally(batches):
        totals = {}
        for batch in batches:
            for key, rows in batch.groupby(["part", "which"]):
                cases, others, pairs = totals.get(key, (0, 0, 0.0))
                below = others + rows["others"].cumsum() - rows["others"] / 2
                pairs += float((rows["cases"] * below).sum())
                totals[key] = (cases + int(rows["cases"].sum()), others + int(rows["others"].sum()), pairs)
        yield pd.DataFrame([(*key, *total) for key, total in totals.items()], columns=["part", "which", "cases", "others", "pairs"])

    parts = ordered.select(F.spark_partition_id().alias("part"), "which", "cases", "others")
    tallies = parts.mapInPandas(tally, "part int, which int, cases long, others long, pairs double").collect()
    found = [(0, 0, 0.0)] * len(score_cols)
    for r in sorted(tallies, key=lambda r: r["part"]):
        cases, others, pairs = found[r["which"]]
        found[r["which"]] = (cases + r["cases"], others + r["others"], pairs + r["pairs"] + r["cases"] * others)
    return [pairs / (cases * others) if cases and others else None for cases, others, pairs in found]


def mean_known(values) -> float | None:
    """Mean of the values that are not None; None when there is none."""
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def ranking_metrics(scored: DataFrame, score_col: str, label: str = "label") -> DataFrame:
    """One row with the exact areas under the ROC and precision-recall curves.

    The (score, label) pairs are cached once for the class check and the two curves, so the
    model that produced them is applied a single time.
    """
    spark = scored.sparkSession
    pairs = scored.select(F.col(score_col).cast("double").alias(score_col), F.col(label).cast("double").alias(label)).persist()
    try:
        roc = area_under(pairs, score_col, label, "areaUnderROC")
        pr = area_under(pairs, score_col, label, "areaUnderPR")
    finally:
        pairs.unpersist()
    return spark.createDataFrame([(roc, pr)], "auc_roc double, auc_pr double")


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: the share of rows whose prediction equals the label."""
    return scored.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def cross_validate(df: DataFrame, learner, grid: list[dict], folds: int, parallelism: int = 4) -> tuple[list[float | None], object]:
    """k-fold cross-validation of ``learner`` over ``grid`` (a list of {Param: value}) by exact ROC AUC.

    ``df`` has ``label``, ``features`` and a ``fold`` in [0, folds). Returns each candidate's mean area
    over the folds that hold both classes, and the best candidate refitted on all of ``df``. A fold's
    candidates are fitted ``parallelism`` at a time and scored together, in one pass over its rows.
    """
    per_fold = []
    for fold in range(folds):
        train = df.where(F.col("fold") != fold)
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            fitted = list(pool.map(lambda params, train=train: learner.fit(train, params), grid))
        scored = df.where(F.col("fold") == fold).select("label", "features")
        for i, model in enumerate(fitted):
            scored = model.copy({model.rawPredictionCol: f"_raw_{i}", model.predictionCol: ""}).transform(scored)
        scores = [class_one(f"_raw_{i}").alias(f"score_{i}") for i in range(len(grid))]
        per_fold.append(areas_under(scored.select("label", *scores), [f"score_{i}" for i in range(len(grid))]))
    means = [mean_known(areas) for areas in zip(*per_fold)]
    best = max(range(len(grid)), key=lambda i: (means[i] is not None, means[i] or 0.0, -i))
    return means, learner.fit(df, grid[best])


def param_grid(pairs: list[tuple]) -> list[dict]:
    """Cartesian grid from (Param, values) pairs, in row-major order of the pairs."""
    builder = ParamGridBuilder()
    for param, values in pairs:
        builder = builder.addGrid(param, values)
    return builder.build()


def holdout_tune(train: DataFrame, valid: DataFrame, candidates: list, fit_and_score, parallelism: int = 4) -> list[float]:
    """Fit every candidate on ``train`` and return its validation ROC AUC, ``parallelism``
    candidates at a time (each fit is itself a distributed Spark job)."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda c: fit_and_score(c, train, valid), candidates))


def grid_product(**axes) -> list[dict]:
    """Every combination of the given axis values, as dicts."""
    keys = list(axes)
    return [dict(zip(keys, values)) for values in product(*axes.values())]


def metrics_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small DataFrame of per-candidate results (one row per candidate, never per data row)."""
    return spark.createDataFrame(rows, schema)
