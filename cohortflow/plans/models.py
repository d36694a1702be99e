"""Stroke classifiers on the model profile: training, held-out scoring, tuning and reports.

Every classifier uses the eleven ``FEATURES`` in order and the label ``stroke`` (class 0 is
no stroke). Train and test parts come from the id-based split of
``cohortflow.plans.patients.split_parts``. Fitted pipelines (feature steps included) are
saved under the shared checkpoint folder, keyed by the patient table's content and the code, so
that batch scoring, the metric reports and the stream scorer load the same, current model.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, LinearSVC, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions import bands, codebooks, numeric
from cohortflow.operators import ml, relational
from cohortflow.plans import patients
from cohortflow.plans.patients import FEATURES, MODEL_COLUMNS, SPLIT_SEED, TREE_SPLIT_SEED, split_parts
from cohortflow.session import code_fingerprint, data_version, path_exists, workspace
from cohortflow.sources.tables import table_path

FOREST = dict(numTrees=70, maxDepth=10, impurity="gini", minInfoGain=0.001, featureSubsetStrategy="auto", seed=1234567)
SVM = dict(maxIter=15, regParam=0.01)
TREE = dict(maxDepth=12, maxBins=40, impurity="gini", seed=651, minInstancesPerNode=50)
# Weight of a stroke case while the tree grows. Without it neighbouring leaves all predict no
# stroke and are merged, which erases their different shares of cases.
CASE_WEIGHT = 20.0
BOOSTED_ITERATIONS = 20
MAIN_FORMULA = "stroke ~ . - id"
INTERACTION_FORMULA = "stroke ~ . - id + work_type:hypertension"
FOLD_SEED = 97
VALIDATION_SEED = 311


def with_label(model_profile: DataFrame) -> DataFrame:
    """The model profile with ``label`` (stroke indexed in alphabetical order, so '0' -> 0.0)."""
    return ml.index_label(model_profile, "stroke", "label")


def parts(model_profile: DataFrame, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """Train and test parts of the labelled model profile by the id-based split of ``seed``."""
    split = split_parts(with_label(model_profile), seed)
    return split.where(F.col("part") == "train").drop("part"), split.where(F.col("part") == "test").drop("part")


def forest_stages(num_trees: int = FOREST["numTrees"], max_depth: int = FOREST["maxDepth"]) -> list:
    """Assembler and random forest with the fixed settings.

    Each row's node in every tree is cached but never checkpointed: these are several times the rows
    themselves, and a lost part is soon made again from the rows.
    """
    params = {**FOREST, "numTrees": num_trees, "maxDepth": max_depth}
    forest = RandomForestClassifier(labelCol="label", cacheNodeIds=True, checkpointInterval=-1, maxMemoryInMB=512, **params)
    return [ml.assemble_features(FEATURES), forest]


def svm_stages(max_iter: int = SVM["maxIter"], reg_param: float = SVM["regParam"]) -> list:
    """Assembler and linear SVM."""
    return [ml.assemble_features(FEATURES), LinearSVC(labelCol="label", maxIter=max_iter, regParam=reg_param)]


def tree_stages() -> list:
    """Assembler and decision tree with the fixed settings."""
    return [ml.assemble_features(FEATURES), DecisionTreeClassifier(labelCol="label", weightCol="weight", cacheNodeIds=True, **TREE)]


def model_path(spark: SparkSession, base_dir: str, name: str, table: str = "stroke_patients", code: tuple = ()) -> str:
    """Where the model trained by the current code from ``table`` as it now is in ``base_dir`` is stored.

    The path changes when the table does, so a changed table gets a new model. ``code`` names further
    modules that the training depends on.
    """
    source = os.path.abspath(base_dir) if "://" not in base_dir else base_dir
    version = code_fingerprint(sys.modules[__name__], patients, ml, relational, bands, codebooks, numeric, *code)
    data = data_version(spark, table_path(base_dir, table))
    return workspace(spark, "models", name, source, version, data) + "/model"


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline to a new folder (an existing folder is an error)."""
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline."""
    return PipelineModel.load(path)


def publish_model(spark: SparkSession, model: PipelineModel, path: str) -> PipelineModel:
    """Save ``model`` under a private temporary name next to ``path`` and rename it into place.

    Readers never see a half-written model. When another run published first, its model is
    kept and returned, and only the temporary folder made here is removed.
    """
    import uuid

    staging = f"{path}.staging-{uuid.uuid4().hex}"
    save_model(model, staging)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(target.getParent())
    staged = jvm.org.apache.hadoop.fs.Path(staging)
    # A rename onto an existing folder would nest the new model inside it, so check first.
    if not fs.exists(target) and fs.rename(staged, target):
        return model
    fs.delete(staged, True)
    return load_model(path)


_LOADED: dict[tuple[str, str], PipelineModel] = {}


def stored_model(spark: SparkSession, path: str, train) -> PipelineModel:
    """The model stored at ``path``; when there is none, train it with ``train()`` and publish it.

    The path is keyed by the input and the code version, so a stored model is exactly what
    ``train()`` would produce again. Models already loaded by this application are reused
    instead of being read again.
    """
    key = (spark.sparkContext.applicationId, path)
    if key not in _LOADED:
        if path_exists(spark, f"{path}/metadata"):
            _LOADED[key] = load_model(path)
        else:
            _LOADED[key] = publish_model(spark, train(), path)
    return _LOADED[key]


# ---------------------------------------------------------------- random forest


def fit_forest(model_profile: DataFrame) -> PipelineModel:
    """Fit the forest pipeline on the train part."""
    train, _ = parts(model_profile)
    return ml.fit_pipeline(train, forest_stages())


def forest_test_scores(model: PipelineModel, model_profile: DataFrame) -> DataFrame:
    """id, label, prediction and probability of stroke for every test patient."""
    _, test = parts(model_profile)
    scored = ml.score(model, test, ["id", F.col("label").cast("int").alias("label")])
    return scored.select("id", "label", "prediction", "probability")


def score_batch(model: PipelineModel, model_profile: DataFrame) -> DataFrame:
    """Every patient of the model profile with the forest's prediction and probability of stroke."""
    return ml.score(model, model_profile, ["id"]).select("id", "prediction", "probability")


def test_report(scored: DataFrame, score_col: str) -> DataFrame:
    """One row: accuracy, ROC AUC and PR AUC of held-out predictions."""
    ranks = ml.ranking_metrics(scored, score_col)
    return ml.accuracy(scored).crossJoin(ranks)


# ---------------------------------------------------------------- linear SVM


def fit_svm(model_profile: DataFrame, max_iter: int = SVM["maxIter"], reg_param: float = SVM["regParam"]) -> PipelineModel:
    """Fit the linear SVM pipeline on the train part."""
    train, _ = parts(model_profile)
    return ml.fit_pipeline(train, svm_stages(max_iter, reg_param))


def svm_test_scores(model: PipelineModel, model_profile: DataFrame) -> DataFrame:
    """id, label, raw score of stroke and prediction for every test patient."""
    _, test = parts(model_profile)
    scored = ml.score(model, test, ["id", F.col("label").cast("int").alias("label")], probability=False)
    return scored.select("id", "label", "raw_score", "prediction")


# ---------------------------------------------------------------- gradient-boosted trees


def formula_frame(model_profile: DataFrame, formula: str = MAIN_FORMULA, fitted_on: DataFrame | None = None) -> DataFrame:
    """Sparse formula features: ``id``, ``label`` and ``features`` (a vector)."""
    stage = ml.formula_features(formula)
    cols = [c for c in MODEL_COLUMNS if c in model_profile.columns]
    fitted = stage.fit((fitted_on if fitted_on is not None else model_profile).select(*cols))
    return fitted.transform(model_profile.select(*cols)).select("id", "label", "features")


def boosted_parts(model_profile: DataFrame, formula: str = MAIN_FORMULA) -> tuple[DataFrame, DataFrame]:
    """Train and test parts as formula features, the formula fitted on the train part."""
    split = split_parts(model_profile.select(*MODEL_COLUMNS), SPLIT_SEED)
    train = split.where(F.col("part") == "train").drop("part")
    test = split.where(F.col("part") == "test").drop("part")
    return formula_frame(train, formula), formula_frame(test, formula, fitted_on=train)


def boosted_stages(max_iter: int = BOOSTED_ITERATIONS, max_depth: int = 5, max_bins: int = 32) -> list:
    """Gradient-boosted trees on formula features."""
    return [GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth, maxBins=max_bins, seed=7)]


def fit_boosted(train: DataFrame, max_iter: int = BOOSTED_ITERATIONS, max_depth: int = 5, max_bins: int = 32) -> PipelineModel:
    """Fit gradient-boosted trees on formula features."""
    return ml.fit_pipeline(train, boosted_stages(max_iter, max_depth, max_bins))


def boosted_test_scores(model: PipelineModel, test: DataFrame) -> DataFrame:
    """id, label, prediction and probability of stroke for every test patient."""
    scored = ml.score(model, test, ["id", F.col("label").cast("int").alias("label")])
    return scored.select("id", "label", "prediction", "probability")


def class_balance(model_profile: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Class counts and percentages in the train and test parts."""
    split = split_parts(model_profile.select("id", "stroke"), seed)
    counts = split.groupBy("part", "stroke").agg(F.count("*").alias("n"))
    from cohortflow.operators.windows import share_within

    return share_within(counts, "n", ["part"], "pct")


# ---------------------------------------------------------------- decision tree


def fit_tree(model_profile: DataFrame) -> PipelineModel:
    """Fit the decision tree on its own train part (split seed 50111)."""
    train, _ = parts(model_profile, TREE_SPLIT_SEED)
    weight = F.when(F.col("label") == 1, CASE_WEIGHT).otherwise(1.0)
    return ml.fit_pipeline(train.withColumn("weight", weight), tree_stages())


def tree_test_scores(model: PipelineModel, model_profile: DataFrame) -> DataFrame:
    """id, label, prediction and leaf share of stroke for every test patient.

    The tree reports shares of case-weighted patients; they are turned back into plain shares, and
    the prediction is the majority of the leaf's patients.
    """
    _, test = parts(model_profile, TREE_SPLIT_SEED)
    scored = ml.score(model, test, ["id", F.col("label").cast("int").alias("label")])
    weighted = F.col("probability")
    share = weighted / (weighted + CASE_WEIGHT * (1 - weighted))
    plain = scored.withColumn("probability", share)
    return plain.select("id", "label", (F.col("probability") > 0.5).cast("double").alias("prediction"), "probability")


def tree_rules(model: PipelineModel) -> str:
    """The learned decision rules as indented text."""
    return model.stages[-1].toDebugString


# ---------------------------------------------------------------- tuning


def _best_flags(rows: list[tuple], metric_index: int, tie_key) -> list[bool]:
    best = min(range(len(rows)), key=lambda i: (-(rows[i][metric_index] if rows[i][metric_index] is not None else float("-inf")), tie_key(rows[i])))
    return [i == best for i in range(len(rows))]


def tuning_parallelism(spark: SparkSession, candidates: int) -> int:
    """How many candidate fits run at once: every candidate when the cluster has the cores,
    since each fit is itself a chain of small distributed jobs whose scheduling dominates."""
    return max(1, min(candidates, spark.sparkContext.defaultParallelism))


def tune_svm(
    model_profile: DataFrame,
    parallelism: int | None = None,
    max_iters: Sequence[int] = (5, 10, 12, 15, 17, 20),
    reg_params: Sequence[float] = (0.1, 0.01),
):
    """3-fold cross-validation of the linear SVM over max_iter x reg_param, by ROC AUC of the
    raw score. Returns (results DataFrame, refitted best model)."""
    assembler, svc = svm_stages()
    train, _ = parts(model_profile)
    train = assembler.transform(ml.balanced(ml.add_folds(train, 3, FOLD_SEED))).select("label", "features", "fold")
    train = ml.side_by_side(train).persist()
    grid = ml.param_grid([(svc.maxIter, list(max_iters)), (svc.regParam, list(reg_params))])
    parallelism = parallelism or tuning_parallelism(model_profile.sparkSession, len(grid))
    aucs, best = ml.cross_validate(train, svc, grid, 3, parallelism)
    train.unpersist()
    rows = [(int(g[svc.maxIter]), float(g[svc.regParam]), auc) for g, auc in zip(grid, aucs)]
    flags = _best_flags(rows, 2, lambda r: (r[0], -r[1]))
    out = [(*r, f) for r, f in zip(rows, flags)]
    frame = ml.metrics_frame(model_profile.sparkSession, out, "max_iter int, reg_param double, mean_auc double, is_best boolean")
    return frame, PipelineModel([assembler, best])


def tune_forest(
    model_profile: DataFrame,
    parallelism: int | None = None,
    depths: Sequence[int] = (10, 20, 25, 30),
    tree_counts: Sequence[int] = (50, 60, 70, 80),
):
    """5-fold cross-validation of the forest over max_depth x num_trees, by ROC AUC of the
    probability of stroke. Each depth is fitted once per fold with the largest number of trees.
    Returns (results DataFrame, refitted best model)."""
    spark = model_profile.sparkSession
    train, _ = parts(model_profile)
    train = ml.balanced(ml.add_folds(train, 5, FOLD_SEED)).persist()
    fits = ml.grid_product(max_depth=depths, fold=range(5))

    def run(c, rows, _):
        forest = Pipeline(stages=forest_stages(max(tree_counts), c["max_depth"])).fit(rows.where(F.col("fold") != c["fold"]))
        staged = staged_shares(forest, rows.where(F.col("fold") == c["fold"]), tree_counts)
        return ml.areas_under(staged, [f"share_{k}" for k in tree_counts])

    aucs = ml.holdout_tune(train, train, fits, run, parallelism or tuning_parallelism(spark, len(fits)))
    rows = []
    for depth in depths:
        folds = [auc for c, auc in zip(fits, aucs) if c["max_depth"] == depth]
        for count, per_fold in zip(tree_counts, zip(*folds)):
            rows.append((depth, count, ml.mean_known(per_fold)))
    flags = _best_flags(rows, 2, lambda r: (r[0], r[1]))
    depth, count, _ = next(r for r, f in zip(rows, flags) if f)
    best = Pipeline(stages=forest_stages(count, depth)).fit(train)
    train.unpersist()
    out = [(*r, f) for r, f in zip(rows, flags)]
    return ml.metrics_frame(spark, out, "max_depth int, num_trees int, mean_auc double, is_best boolean"), best


def staged_shares(model: PipelineModel, df: DataFrame, counts: Sequence[int]) -> DataFrame:
    """``label`` and ``share_<k>`` for each k in ``counts``: the probability of stroke by the first k trees.

    The trees of a forest are grown independently, so the first k trees of a larger forest are a
    forest of k trees, and one fit scores every tree count of a grid. The whole forest is applied at
    once, and only the votes of trees beyond the smallest k are looked up one by one and taken off.
    """
    *prepare, forest = model.stages
    for stage in prepare:
        df = stage.transform(df)
    features, least = forest.getFeaturesCol(), min(counts)
    out = forest.copy().setProbabilityCol("").setPredictionCol("").transform(df.select("label", features))
    votes = []
    for i, tree in enumerate(forest.trees[least:]):
        tree = tree.copy().setFeaturesCol(features).setRawPredictionCol("").setPredictionCol("")
        out = tree.setProbabilityCol(f"_tree_{i}").transform(out)
        votes.append(ml.class_one(f"_tree_{i}"))
    out = out.select("label", ml.class_one("rawPrediction").alias("_all"), F.array(F.lit(0.0), *votes).alias("_votes"))
    shares = []
    for k in counts:
        beyond = F.aggregate(F.slice("_votes", k - least + 2, len(votes) + 1), F.lit(0.0), lambda a, b: a + b)
        shares.append(F.round((F.col("_all") - beyond) / k, 12).alias(f"share_{k}"))
    return out.select("label", *shares)


def staged_margins(model, df: DataFrame, stages: Sequence[int]) -> DataFrame:
    """``df`` with ``margin_<k>`` for each k in ``stages``: the raw score of the ensemble made of
    the first k trees of a fitted gradient-boosted model.

    Boosting is sequential, and without row or feature subsampling the first k trees of a
    model trained for n >= k iterations are exactly the model trained for k iterations, so one
    fit scores every iteration count of a grid.
    """
    gbt = model.stages[-1] if hasattr(model, "stages") else model
    trees, weights = gbt.trees, gbt.treeWeights
    out = df
    for i, tree in enumerate(trees[: max(stages)]):
        out = tree.copy().setFeaturesCol(gbt.getFeaturesCol()).setPredictionCol(f"_tree_{i}").transform(out)
    margins = {}
    for k in stages:
        margin = F.lit(0.0)
        for i in range(k):
            margin = margin + F.lit(float(weights[i])) * F.col(f"_tree_{i}")
        margins[f"margin_{k}"] = margin
    return out.withColumns(margins).drop(*[f"_tree_{i}" for i in range(max(stages))])


def tune_boosted(
    model_profile: DataFrame,
    parallelism: int | None = None,
    depths: Sequence[int] = (2, 5, 10),
    bins: Sequence[int] = (10, 20, 40),
    iterations: Sequence[int] = (5, 10, 20),
):
    """Hold-out tuning of boosted trees over two formulas x depth x bins x iterations.

    Inside the train part, 75% fits and 25% validates (an id-based split); candidates are
    ranked by validation ROC AUC of the raw score. Each (formula, depth, bins) is fitted once
    with the largest iteration count and the smaller counts are scored from its first trees.
    The best candidate is refitted on the whole train part and scored on the test part.
    Returns (results DataFrame, refitted best model, its test scores).
    """
    split = split_parts(model_profile.select(*MODEL_COLUMNS), SPLIT_SEED)
    train = split.where(F.col("part") == "train").drop("part")
    inner = split_parts(train, VALIDATION_SEED, 0.75)
    fit_part = inner.where(F.col("part") == "train").drop("part")
    valid_part = inner.where(F.col("part") == "test").drop("part")
    results = []
    for name, formula in (("main", MAIN_FORMULA), ("interaction", INTERACTION_FORMULA)):
        fit_f = ml.balanced(formula_frame(fit_part, formula)).persist()
        valid_f = formula_frame(valid_part, formula, fitted_on=fit_part).persist()
        candidates = ml.grid_product(max_depth=depths, max_bins=bins)

        def run(c, tr, va):
            # The rows are dealt out once for all candidates, not again for each.
            model = Pipeline(stages=boosted_stages(max(iterations), c["max_depth"], c["max_bins"])).fit(tr)
            return ml.areas_under(staged_margins(model, va, iterations), [f"margin_{k}" for k in iterations])

        aucs = ml.holdout_tune(fit_f, valid_f, candidates, run, parallelism or tuning_parallelism(fit_f.sparkSession, len(candidates)))
        for c, per_stage in zip(candidates, aucs):
            results += [(name, c["max_depth"], c["max_bins"], k, a) for k, a in zip(iterations, per_stage)]
        fit_f.unpersist()
        valid_f.unpersist()
    flags = _best_flags(results, 4, lambda r: (r[0] != "main", r[1], r[2], r[3]))
    out = [(*r, f) for r, f in zip(results, flags)]
    best = next(r for r, f in zip(results, flags) if f)
    frame = ml.metrics_frame(
        model_profile.sparkSession,
        out,
        "formula string, max_depth int, max_bins int, max_iter int, validation_auc double, is_best boolean",
    )
    name, depth, bins, rounds, _ = best
    fit_all, test = boosted_parts(model_profile, MAIN_FORMULA if name == "main" else INTERACTION_FORMULA)
    model = fit_boosted(fit_all, rounds, depth, bins)
    return frame, model, boosted_test_scores(model, test)
