"""Groups of card customers who use their card alike.

Customers are compared by five measures of use, each put on a common scale, and grouped by k-means. Its
result depends on where it starts, so several starts are tried and the tightest grouping is kept.
The saved pipeline holds the scale, the centres and the numbering of the segments, so it puts new
customers into the same segments.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.operators import ml
from cohortflow.plans.cards import clean_cards

USE_COLUMNS = ["credit_limit", "total_revolving_bal", "total_trans_amt", "total_trans_ct", "months_inactive_12_mon"]
SEGMENTS = 5
STARTS = (11, 23, 37, 53)


def card_use(raw: DataFrame) -> DataFrame:
    """Cleaned customers with the five measures as doubles; customers who lack one are left out."""
    cleaned = clean_cards(raw, ["attrition_flag", *USE_COLUMNS])
    return cleaned.select("clientnum", "attrition_flag", *[F.col(c).cast("double").alias(c) for c in USE_COLUMNS]).dropna(subset=USE_COLUMNS)


def fit_segments(customers: DataFrame, k: int = SEGMENTS) -> PipelineModel:
    """Fit the scale and up to ``k`` centres, with segments numbered from the largest to the smallest."""
    rows = ml.balanced(customers, "clientnum")
    scaler = StandardScaler(inputCol="measures", outputCol="features", withMean=True)
    scale = Pipeline(stages=[ml.assemble_features(USE_COLUMNS, "measures"), scaler]).fit(rows)
    # Not cached here: each k-means run then keeps its own rows unpacked, which makes its many passes faster.
    scaled = ml.side_by_side(scale.transform(rows).select("features"), len(STARTS))
    # The row solver also takes tables with fewer different customers than segments.
    means = KMeans(k=k, maxIter=200, tol=1e-4, predictionCol="cluster", solver="row")
    with ThreadPoolExecutor(max_workers=len(STARTS)) as pool:
        tried = list(pool.map(lambda seed: means.copy({means.seed: seed}).fit(scaled), STARTS))
    best = min(tried, key=lambda model: model.summary.trainingCost)
    sizes = {r["cluster"]: r["count"] for r in best.transform(scaled).groupBy("cluster").count().collect()}
    centres = [tuple(c) for c in best.clusterCenters()]
    ranked = sorted(range(len(centres)), key=lambda i: (-sizes.get(i, 0), centres[i]))
    numbers = ", ".join(str(ranked.index(i) + 1) for i in range(len(centres)))
    numbering = SQLTransformer(statement=f"SELECT *, element_at(array({numbers}), cluster + 1) AS segment FROM __THIS__")
    return PipelineModel([*scale.stages, best, numbering])


def assign_segments(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """``customers`` with their segment and ``distance``, the straight-line distance to its centre in standard deviations."""
    centres = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.stages[-2].clusterCenters()])
    gaps = F.zip_with(vector_to_array("features"), centres[F.col("cluster")], lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap))
    return model.transform(customers).withColumn("distance", distance).select(*customers.columns, "segment", "distance")


def segment_profiles(assigned: DataFrame) -> DataFrame:
    """(segment, n_customers, attrited_share, the mean of each measure) of every segment."""
    left = F.avg((F.col("attrition_flag") == "Attrited Customer").cast("double")).alias("attrited_share")
    return assigned.groupBy("segment").agg(F.count("*").alias("n_customers"), left, *[F.avg(c).alias(c) for c in USE_COLUMNS]).orderBy("segment")
