"""One entry point per named analysis: ``job(spark, base_dir, out_dir=None) -> DataFrame``.

``base_dir`` is the folder holding the raw tables as ``<name>.parquet``. Each job reads only
the tables it needs and returns its result lazily. When ``out_dir`` is given, the job also
writes its declared outputs there (key-sorted tab-separated text for the sales and card
reports, headed CSV or JSON lines for the prepared profiles, model folders for the
classifiers) and returns the same result.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators import graph as graph_ops
from cohortflow.operators import ml as ml_ops
from cohortflow.plans import buyer_span as BS
from cohortflow.plans import calibration as CB
from cohortflow.plans import card_segments as CS
from cohortflow.plans import cards as C
from cohortflow.plans import case_control as CC
from cohortflow.plans import churn as CH
from cohortflow.plans import cohorts as K
from cohortflow.plans import drift as D
from cohortflow.plans import feed_reports as FR
from cohortflow.plans import models as M
from cohortflow.plans import patient_graph as G
from cohortflow.plans import patient_sources as PS
from cohortflow.plans import patients as P
from cohortflow.plans import profiling as R
from cohortflow.plans import release as RL
from cohortflow.plans import sales as S
from cohortflow.plans import sales_export as SX
from cohortflow.plans import sales_forecast as SF
from cohortflow.plans import sales_summaries as SS
from cohortflow.session import code_fingerprint, path_exists, workspace
from cohortflow.sources.files import write_csv, write_json, write_keyed_text
from cohortflow.sources.tables import read_table, table_path
from cohortflow.streaming import feed as FD
from cohortflow.streaming import feed_history as FH

LOG = logging.getLogger(__name__)


def _keyed(df: DataFrame, out_dir: str | None, name: str, keys: list[str]) -> DataFrame:
    if out_dir:
        write_keyed_text(df, f"{out_dir.rstrip('/')}/{name}", keys)
    return df


def _purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "purchases")


# ---------------------------------------------------------------- sales


def ingest_purchases(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated sales; with ``out_dir`` writes ``purchases.parquet`` (the cleaned table, readable
    by every sales job) and ``purchases_quarantine.parquet`` (set-aside lines with a reason)."""
    ingested = S.ingest_purchases(_purchases(spark, base_dir))
    if out_dir:
        cached = ingested.persist()
        try:
            S.valid_sales(cached).write.parquet(f"{out_dir}/purchases.parquet")
            S.quarantined_sales(cached).write.parquet(f"{out_dir}/purchases_quarantine.parquet")
        finally:
            cached.unpersist()
    return S.valid_sales(ingested)


def quarantined_purchases(spark, base_dir, out_dir=None):
    """Sales set aside at ingestion, one row per sale_id with the reason."""
    return S.quarantined_sales(S.ingest_purchases(_purchases(spark, base_dir)))


def load_sales_export(spark, base_dir, out_dir=None):
    """Typed sales from the raw text export; with ``out_dir`` writes them as ``sales.parquet`` and the
    lines set aside, with a reason, as ``sales_damaged.parquet``."""
    parsed = SX.parse_export(read_table(spark, base_dir, "sales_export"))
    if out_dir:
        SX.readable_sales(parsed).write.parquet(f"{out_dir}/sales.parquet")
        SX.damaged_lines(parsed).write.parquet(f"{out_dir}/sales_damaged.parquet")
    return SX.readable_sales(parsed)


def buyer_retention(spark, base_dir, out_dir=None):
    df = S.buyer_retention(_purchases(spark, base_dir))
    return _keyed(df, out_dir, "buyer_retention", ["cohort", "months_after"])


def segment_buyers(spark, base_dir, out_dir=None):
    return S.segment_buyers(_purchases(spark, base_dir))


def forecast_sales(spark, base_dir, out_dir=None):
    """Each country's daily number of sales, forecast for the last four weeks and the next four.

    The error of the last four weeks is logged per country, and with ``out_dir`` written."""
    forecast = SF.forecast_sales(_purchases(spark, base_dir)).checkpoint()
    errors = SF.forecast_errors(forecast)
    for row in errors.orderBy(F.desc("n_sales"), "country").toLocalIterator():
        LOG.info("sales forecast of the last four weeks: %s", row.asDict())
    _write_report(errors, out_dir, "sales_forecast_errors")
    return _keyed(forecast, out_dir, "sales_forecast", ["country", "day"])


def screen_sale_prices(spark, base_dir, out_dir=None, factor: float = 10.0):
    """Sales priced far from their product's median; with ``out_dir`` also each product's revenue
    with and without them."""
    priced = S.priced_sales(_purchases(spark, base_dir))
    if out_dir:
        _keyed(S.revenue_without_outliers(priced, factor), out_dir, "revenue_without_outliers", ["product"])
    return S.price_outliers(priced, factor)


def sales_count_by_payment_place(spark, base_dir, out_dir=None):
    df = S.sales_count_by_payment_place(_purchases(spark, base_dir))
    return _keyed(df, out_dir, "sales_count_by_payment_place", ["payment_type", "state", "country"])


def top_payment_by_state(spark, base_dir, out_dir=None):
    df = S.top_payment_by_state(_purchases(spark, base_dir))
    return _keyed(df, out_dir, "top_payment_by_state", ["state", "payment_type"])


def mid_frequency_payments(spark, base_dir, out_dir=None):
    df = S.mid_frequency_payments(_purchases(spark, base_dir))
    return _keyed(df, out_dir, "mid_frequency_payments", ["country", "payment_type"])


def newest_account_by_country(spark, base_dir, out_dir=None):
    df = S.newest_account_by_country(_purchases(spark, base_dir))
    return _keyed(df, out_dir, "newest_account_by_country", ["country"])


def top_city_by_country(spark, base_dir, out_dir=None):
    df = S.top_city_by_country(_purchases(spark, base_dir))
    return _keyed(df, out_dir, "top_city_by_country", ["country"])


def repeat_buyers(spark, base_dir, out_dir=None, min_count: int = 2):
    df = S.repeat_buyers(_purchases(spark, base_dir), min_count)
    return _keyed(df, out_dir, "repeat_buyers", ["name", "country", "n"])


def multi_country_buyers(spark, base_dir, out_dir=None):
    df = S.multi_country_buyers(_purchases(spark, base_dir))
    return _keyed(df, out_dir, "multi_country_buyers", ["name"])


def country_with_most_cities(spark, base_dir, out_dir=None):
    df = S.country_with_most_cities(_purchases(spark, base_dir))
    return _keyed(df, out_dir, "country_with_most_cities", ["country"])


def latest_login_by_country(spark, base_dir, out_dir=None):
    df = S.latest_login_by_country(_purchases(spark, base_dir))
    return _keyed(df, out_dir, "latest_login_by_country", ["country"])


def farthest_pair_by_country(spark, base_dir, out_dir=None):
    df = S.farthest_pair_by_country(_purchases(spark, base_dir))
    return _keyed(df, out_dir, "farthest_pair_by_country", ["country"])


def widest_span_by_country(spark, base_dir, out_dir=None):
    df = BS.widest_span_by_country(_purchases(spark, base_dir))
    return _keyed(df, out_dir, "widest_span_by_country", ["country"])


def revenue_cube(spark, base_dir, out_dir=None):
    """Revenue at all 16 levels of country, product, payment type and month; with ``out_dir`` also
    written there as ``revenue_cube.parquet``, a folder per level."""
    cube = SS.revenue_cube(_purchases(spark, base_dir))
    if out_dir:
        cube.write.partitionBy("level").parquet(f"{out_dir}/revenue_cube.parquet")
    return cube


def active_buyers_by_day(spark, base_dir, out_dir=None, days: int = 30):
    """Active buyers per day and over the last ``days`` days, from one stored sketch per day.

    The sketches are written to ``daily_buyers.parquet`` in ``out_dir``, else to a new folder in the
    shared one; ``sales_summaries.count_buyers`` answers for any range of days from them."""
    folder = f"{out_dir or workspace(spark, 'daily_buyers', base_dir, uuid.uuid4().hex)}/daily_buyers.parquet"
    SS.daily_buyers(_purchases(spark, base_dir)).write.parquet(folder)
    return SS.active_buyers_by_day(spark.read.parquet(folder), days)


def combine_sales_sources(spark, base_dir, out_dir=None):
    """Sales of the purchase table and of the text export in one table; with ``out_dir`` also written
    there as ``sales_combined.parquet``. What each source lost is logged, and with ``out_dir`` written."""
    purchases, export = _purchases(spark, base_dir), read_table(spark, base_dir, "sales_export")
    combined = SS.combine_sales_sources(purchases, export)
    losses = SS.source_losses(purchases, export, combined)
    LOG.info("rows set aside or repeated: %s", [r.asDict() for r in losses.collect()])
    _write_report(losses, out_dir, "sales_combined_losses")
    if out_dir:
        combined.write.partitionBy("source").parquet(f"{out_dir}/sales_combined.parquet")
    return combined


def revenue_by_country_payment(spark, base_dir, out_dir=None):
    df = S.revenue_by_country_payment(_purchases(spark, base_dir))
    return _keyed(df, out_dir, "revenue_by_country_payment", ["country", "payment_type"])


def top_country_by_day(spark, base_dir, out_dir=None):
    df = S.top_country_by_day(_purchases(spark, base_dir))
    return _keyed(df, out_dir, "top_country_by_day", ["day"])


def mean_price_by_state_payment(spark, base_dir, out_dir=None):
    df = S.mean_price_by_state_payment(_purchases(spark, base_dir))
    return _keyed(df, out_dir, "mean_price_by_state_payment", ["state", "payment_type"])


def evening_revenue(spark, base_dir, out_dir=None, from_hour: int = 18):
    df = S.evening_revenue(_purchases(spark, base_dir), from_hour)
    return _keyed(df, out_dir, "evening_revenue", ["country", "product"])


def cheapest_payment_by_country(spark, base_dir, out_dir=None):
    df = S.cheapest_payment_by_country(_purchases(spark, base_dir))
    return _keyed(df, out_dir, "cheapest_payment_by_country", ["country"])


def sales_by_hour(spark, base_dir, out_dir=None):
    df = S.sales_by_hour(_purchases(spark, base_dir))
    return _keyed(df, out_dir, "sales_by_hour", ["hour"])


def revenue_by_country_search(spark, base_dir, out_dir=None, term: str = "ul"):
    df = S.revenue_by_country_search(_purchases(spark, base_dir), term)
    return _keyed(df, out_dir, "revenue_by_country_search", ["country"])


# ---------------------------------------------------------------- card customers


def _cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "card_customers")


def prepare_card_customers(spark, base_dir, out_dir=None):
    """Cleaned card customers with code columns; with ``out_dir`` writes ``cards_labelled/`` and
    ``cards_coded/`` as headed CSV, both sorted by clientnum from one persisted plan so their
    rows align."""
    prepared = C.prepare_card_customers(_cards(spark, base_dir))
    if out_dir:
        ordered = prepared.orderBy("clientnum").persist()
        try:
            labelled, coded = C.labelled_and_coded(ordered)
            write_csv(labelled, f"{out_dir}/cards_labelled")
            write_csv(coded, f"{out_dir}/cards_coded")
        finally:
            ordered.unpersist()
    return prepared


def top_card_by_gender(spark, base_dir, out_dir=None):
    return _keyed(C.top_card_by_gender(_cards(spark, base_dir)), out_dir, "top_card_by_gender", ["gender"])


def top_income_by_education(spark, base_dir, out_dir=None):
    return _keyed(C.top_income_by_education(_cards(spark, base_dir)), out_dir, "top_income_by_education", ["education_level"])


def top_churn_age(spark, base_dir, out_dir=None):
    return _keyed(C.top_churn_age(_cards(spark, base_dir)), out_dir, "top_churn_age", ["attrition_flag"])


def top_churn_age_by_tenure(spark, base_dir, out_dir=None):
    return _keyed(C.top_churn_age_by_tenure(_cards(spark, base_dir)), out_dir, "top_churn_age_by_tenure", ["attrition_flag"])


def card_tenure_survival(spark, base_dir, out_dir=None):
    """Share of customers of each card category who stay longer than each month."""
    df = C.tenure_survival(_cards(spark, base_dir))
    return _keyed(df, out_dir, "card_tenure_survival", ["card_category", "month"])


def top_profile_by_attrition(spark, base_dir, out_dir=None):
    return _keyed(C.top_profile_by_attrition(_cards(spark, base_dir)), out_dir, "top_profile_by_attrition", ["attrition_flag"])


def credit_limit_by_age_band(spark, base_dir, out_dir=None, width: int = 10):
    return _keyed(C.credit_limit_by_age_band(_cards(spark, base_dir), width), out_dir, "credit_limit_by_age_band", ["lo"])


def age_by_utilization_band(spark, base_dir, out_dir=None, width: int = 10):
    return _keyed(C.age_by_utilization_band(_cards(spark, base_dir), width), out_dir, "age_by_utilization_band", ["lo"])


# ---------------------------------------------------------------- patient profiles


def _patients(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stroke_patients")


def _complete(spark, base_dir):
    return P.complete_profile(_patients(spark, base_dir))


def _mean(spark, base_dir):
    return P.mean_profile(_patients(spark, base_dir))


def _joined(spark, base_dir):
    return P.join_halves(read_table(spark, base_dir, "patient_demographics"), read_table(spark, base_dir, "patient_health"))


def prepare_patients_complete(spark, base_dir, out_dir=None):
    """Complete-case profile: numeric BMI and gender Male or Female; with out_dir also as CSV."""
    df = _complete(spark, base_dir)
    if out_dir:
        write_csv(df, f"{out_dir}/patients_complete")
    return df


def prepare_patients_mean(spark, base_dir, out_dir=None):
    """Mean-imputed profile; with ``out_dir`` writes ``patients_mean_csv/`` (headed CSV) and
    ``patients_mean_json/`` (JSON lines)."""
    df = _mean(spark, base_dir)
    if out_dir:
        cached = df.persist()
        try:
            write_csv(cached, f"{out_dir}/patients_mean_csv")
            write_json(cached, f"{out_dir}/patients_mean_json")
        finally:
            cached.unpersist()
    return df


def prepare_patients_model(spark, base_dir, out_dir=None):
    """Numeric model profile; with ``out_dir`` writes ``patients_model/`` as headed CSV, which
    ``cohortflow.plans.patients.read_model_csv`` reads back with the same schema."""
    df = P.model_profile(_patients(spark, base_dir)).select([F.col(f.name).cast(f.dataType) for f in P.MODEL_SCHEMA.fields])
    if out_dir:
        write_csv(df, f"{out_dir}/patients_model")
    return df


def join_patient_halves(spark, base_dir, out_dir=None):
    """One row per patient present in both halves of the split export."""
    return _joined(spark, base_dir)


def patient_bands(spark, base_dir, out_dir=None):
    return P.patient_bands(_patients(spark, base_dir))


def split_patients(spark, base_dir, out_dir=None):
    return P.split_patients(_patients(spark, base_dir))


def stratified_sample(spark, base_dir, out_dir=None):
    return P.sample_patients(_patients(spark, base_dir))


# ---------------------------------------------------------------- cohort statistics


def stroke_by_marriage(spark, base_dir, out_dir=None):
    return K.stroke_by_marriage(_joined(spark, base_dir))


def case_mean_age_by_work(spark, base_dir, out_dir=None):
    return K.case_mean_age_by_work(_joined(spark, base_dir))


def low_risk_cases(spark, base_dir, out_dir=None):
    return K.low_risk_cases(_joined(spark, base_dir))


def mean_age_by_outcome_work(spark, base_dir, out_dir=None, residence: str = "Urban"):
    return K.mean_age_by_outcome_work(_joined(spark, base_dir), residence)


def cases_by_life_stage(spark, base_dir, out_dir=None):
    return K.cases_by_life_stage(P.mean_profile(_patients(spark, base_dir), bmi=False))


def bmi_class_share(spark, base_dir, out_dir=None):
    return K.bmi_class_share(_mean(spark, base_dir))


def gender_share_by_outcome(spark, base_dir, out_dir=None):
    return K.gender_share_by_outcome(P.mean_profile(_patients(spark, base_dir), bmi=False))


def stroke_by_residence(spark, base_dir, out_dir=None):
    return K.stroke_by_residence(_complete(spark, base_dir))


def smoking_cases_by_gender(spark, base_dir, out_dir=None):
    return K.smoking_cases_by_gender(_complete(spark, base_dir))


def diabetic_women_outcomes(spark, base_dir, out_dir=None):
    return K.diabetic_women_outcomes(_complete(spark, base_dir))


def stroke_rate_given(spark, base_dir, out_dir=None):
    return K.stroke_rate_given(_complete(spark, base_dir))


def case_modal_bmi(spark, base_dir, out_dir=None):
    return K.case_modal_bmi(_complete(spark, base_dir))


def stroke_rate_by_weight(spark, base_dir, out_dir=None):
    return K.stroke_rate_by_weight(_complete(spark, base_dir))


def stroke_rate_by_gender(spark, base_dir, out_dir=None):
    return K.stroke_rate_by_gender(_complete(spark, base_dir))


def stroke_risk_factors(spark, base_dir, out_dir=None):
    return K.stroke_risk_factors(_complete(spark, base_dir))


def minor_cases(spark, base_dir, out_dir=None):
    return K.minor_cases(_complete(spark, base_dir))


def gender_work_crosstab(spark, base_dir, out_dir=None):
    return K.gender_work_crosstab(_complete(spark, base_dir))


def gender_smoking_crosstab(spark, base_dir, out_dir=None):
    return K.gender_smoking_crosstab(_complete(spark, base_dir))


def gender_heart_crosstab(spark, base_dir, out_dir=None):
    return K.gender_heart_crosstab(_complete(spark, base_dir))


def gender_stage_crosstab(spark, base_dir, out_dir=None):
    return K.gender_stage_crosstab(_complete(spark, base_dir))


def stroke_prevalence(spark, base_dir, out_dir=None):
    return K.stroke_prevalence(_complete(spark, base_dir))


def cases_by_work(spark, base_dir, out_dir=None):
    return K.cases_by_work(_complete(spark, base_dir))


def marriage_share_by_outcome(spark, base_dir, out_dir=None):
    return K.marriage_share_by_outcome(_complete(spark, base_dir))


def cases_by_age(spark, base_dir, out_dir=None):
    return K.cases_by_age(_complete(spark, base_dir))


def case_smoking_share(spark, base_dir, out_dir=None):
    return K.case_smoking_share(_complete(spark, base_dir))


def overweight_smoker_share(spark, base_dir, out_dir=None):
    return K.overweight_smoker_share(_complete(spark, base_dir))


# ---------------------------------------------------------------- profiling


def describe_patients(spark, base_dir, out_dir=None):
    return R.describe_patients(_complete(spark, base_dir))


def describe_patients_approx(spark, base_dir, out_dir=None):
    return R.describe_patients_approx(_complete(spark, base_dir))


def describe_case_age_by_marriage(spark, base_dir, out_dir=None):
    return R.describe_case_age_by_marriage(_complete(spark, base_dir))


def null_profile(spark, base_dir, out_dir=None):
    return R.null_profile(_patients(spark, base_dir))


def distinct_values(spark, base_dir, out_dir=None):
    return R.distinct_values(_patients(spark, base_dir))


def category_counts(spark, base_dir, out_dir=None):
    return R.category_counts(_complete(spark, base_dir))


def glucose_histogram(spark, base_dir, out_dir=None, bins: int = 20):
    return R.glucose_histogram(_complete(spark, base_dir), bins)


def glucose_density(spark, base_dir, out_dir=None, points: int = 200):
    return R.glucose_density(_complete(spark, base_dir), points)


def case_age_box_by_work(spark, base_dir, out_dir=None):
    return R.case_age_box_by_work(_complete(spark, base_dir))


def correlation_matrix(spark, base_dir, out_dir=None):
    return R.correlation_matrix(_complete(spark, base_dir))


# ---------------------------------------------------------------- patient graph


def _graph(spark, base_dir):
    model = P.model_profile(_patients(spark, base_dir), bmi=False)
    vertices, edges = G.bipartite_graph(model)
    return model, vertices, edges


def patient_outcome_components(spark, base_dir, out_dir=None):
    """Every vertex of the patient-to-outcome graph with its connected component."""
    _, vertices, edges = _graph(spark, base_dir)
    return G.components(vertices, edges)


def patient_graph_summary(spark, base_dir, out_dir=None):
    """Vertex, edge and component counts of the patient-to-outcome graph."""
    _, vertices, edges = _graph(spark, base_dir)
    return G.summary(vertices, edges, G.components(vertices, edges))


def component_size_histogram(spark, base_dir, out_dir=None):
    _, vertices, edges = _graph(spark, base_dir)
    return G.component_size_histogram(G.components(vertices, edges))


def hypertensive_cohort_top_in_degree(spark, base_dir, out_dir=None, k: int = 5):
    """Top in-degree vertices of the subgraph of hypertensive patients under 60 and all outcomes."""
    return G.cohort_top_in_degree(P.model_profile(_patients(spark, base_dir), bmi=False), k)


def patient_graph_triplets(spark, base_dir, out_dir=None):
    """Every patient-to-outcome edge with the component labels of both ends."""
    _, vertices, edges = _graph(spark, base_dir)
    return G.triplets(edges, G.components(vertices, edges))


def graph_vertex_lookup(spark, base_dir, out_dir=None, ids: tuple[int, ...] = (1, 3)):
    """Resolve vertex ids of the patient-to-outcome graph (default 1 and 3) to what they stand for."""
    return G.vertex_lookup(P.model_profile(_patients(spark, base_dir), bmi=False), list(ids))


# ---------------------------------------------------------------- stroke classifiers


def _model(spark, base_dir):
    return P.model_profile(_patients(spark, base_dir))


def _write_report(df: DataFrame, out_dir: str | None, name: str) -> None:
    if out_dir:
        write_csv(df, f"{out_dir}/{name}", single_file=True)


def stroke_forest(spark: SparkSession, base_dir: str):
    """The stored stroke forest for ``base_dir``, trained and saved on first use."""
    return M.stored_model(spark, M.model_path(spark, base_dir, "stroke_forest"), lambda: M.fit_forest(_model(spark, base_dir)))


def train_stroke_forest(spark, base_dir, out_dir=None):
    """Fit the forest on the train part and publish it (with its feature steps) for batch and
    stream scoring, once per input and code version; return the scored test patients. With
    ``out_dir`` also writes the test report."""
    model_profile = _model(spark, base_dir)
    model = stroke_forest(spark, base_dir)
    scored = M.forest_test_scores(model, model_profile)
    _write_report(M.test_report(scored, "probability"), out_dir, "stroke_forest_report")
    return scored


def score_patients_batch(spark, base_dir, out_dir=None):
    """Every model-profile patient scored by the stored stroke forest."""
    return M.score_batch(stroke_forest(spark, base_dir), _model(spark, base_dir))


def _forest_test(spark, base_dir):
    return M.forest_test_scores(stroke_forest(spark, base_dir), _model(spark, base_dir))


def stroke_confusion_matrix(spark, base_dir, out_dir=None):
    """Actual against predicted classes of the forest on its test part, zero-filled."""
    return ml_ops.confusion_matrix(_forest_test(spark, base_dir))


def stroke_class_metrics(spark, base_dir, out_dir=None):
    """Per-class precision, recall, F1, false-positive rate and accuracy of the forest on its test part."""
    return ml_ops.class_metrics(ml_ops.confusion_matrix(_forest_test(spark, base_dir)))


def stroke_ranking_metrics(spark, base_dir, out_dir=None):
    """Exact ROC and precision-recall areas of the forest's probabilities on its test part."""
    return ml_ops.ranking_metrics(_forest_test(spark, base_dir), "probability")


def train_stroke_svm(spark, base_dir, out_dir=None):
    """Linear SVM on the model profile; scored test part, with out_dir also the test report."""
    model_profile = _model(spark, base_dir)
    model = M.stored_model(spark, M.model_path(spark, base_dir, "stroke_svm"), lambda: M.fit_svm(model_profile))
    scored = M.svm_test_scores(model, model_profile)
    _write_report(M.test_report(scored, "raw_score"), out_dir, "stroke_svm_report")
    return scored


def train_stroke_boosted(spark, base_dir, out_dir=None):
    """Gradient-boosted trees on formula features; scored test part, with out_dir also balance and metric reports."""
    model_profile = _model(spark, base_dir)
    train, test = M.boosted_parts(model_profile)
    model = M.stored_model(spark, M.model_path(spark, base_dir, "stroke_boosted"), lambda: M.fit_boosted(train))
    scored = M.boosted_test_scores(model, test)
    if out_dir:
        _write_report(M.class_balance(model_profile), out_dir, "stroke_boosted_balance")
        confusion = ml_ops.confusion_matrix(scored)
        _write_report(confusion, out_dir, "stroke_boosted_confusion")
        _write_report(ml_ops.class_metrics(confusion), out_dir, "stroke_boosted_class_metrics")
        _write_report(ml_ops.ranking_metrics(scored, "probability"), out_dir, "stroke_boosted_auc")
    return scored


def train_stroke_tree(spark, base_dir, out_dir=None):
    """Decision tree on the model profile; scored test part, with out_dir also its rules and metrics."""
    model_profile = _model(spark, base_dir)
    model = M.stored_model(spark, M.model_path(spark, base_dir, "stroke_tree"), lambda: M.fit_tree(model_profile))
    scored = M.tree_test_scores(model, model_profile)
    if out_dir:
        spark.createDataFrame([(M.tree_rules(model),)], "rules string").coalesce(1).write.text(f"{out_dir}/stroke_tree_rules")
        confusion = ml_ops.confusion_matrix(scored)
        _write_report(ml_ops.class_metrics(confusion), out_dir, "stroke_tree_class_metrics")
        _write_report(ml_ops.ranking_metrics(scored, "probability"), out_dir, "stroke_tree_auc")
    return scored


def predict_card_churn(spark, base_dir, out_dir=None):
    """Probability of leaving for every card customer, from the stored churn forest.

    The forest is trained on first use. Its ROC AUC and confusion matrix on the test part are logged, and
    with ``out_dir`` written."""
    raw = read_table(spark, base_dir, "card_customers")
    path = M.model_path(spark, base_dir, "card_churn", "card_customers", (CH, C))
    scored = CH.churn_scores(M.stored_model(spark, path, lambda: CH.fit_churn(raw)), raw)
    test = scored.where("part = 'test'")
    confusion, ranks = ml_ops.confusion_matrix(test), ml_ops.ranking_metrics(test, "probability")
    LOG.info("card churn on the test part: %s, %s", ranks.first().asDict(), [r.asDict() for r in confusion.collect()])
    _write_report(confusion, out_dir, "card_churn_confusion")
    _write_report(ranks, out_dir, "card_churn_auc")
    return scored


def segment_card_customers(spark, base_dir, out_dir=None):
    """The segment of every card customer and the distance to its centre.

    The centres are saved on first use, so that ``card_segments.assign_segments`` can place new customers.
    Each segment's size, means and share of customers who left are logged, and with ``out_dir`` written."""
    customers = CS.card_use(read_table(spark, base_dir, "card_customers"))
    if customers.isEmpty():
        return customers.select("clientnum", F.lit(0).alias("segment"), F.lit(0.0).alias("distance"))
    path = M.model_path(spark, base_dir, "card_segments", "card_customers", (CS, C))
    assigned = CS.assign_segments(M.stored_model(spark, path, lambda: CS.fit_segments(customers)), customers)
    profiles = CS.segment_profiles(assigned)
    LOG.info("card segments: %s", [r.asDict() for r in profiles.collect()])
    _write_report(profiles, out_dir, "card_segments")
    return assigned.select("clientnum", "segment", "distance")


def calibrate_stroke_probabilities(spark, base_dir, out_dir=None):
    """The test patients' probabilities of stroke by the stored forest, before and after calibration.

    The forest is saved together with its calibration. The mean squared errors and the predicted and
    actual rates of ten groups of patients are logged, and with ``out_dir`` written."""
    model_profile = _model(spark, base_dir)
    path = M.model_path(spark, base_dir, "calibrated_stroke_forest", code=(CB,))
    model = M.stored_model(spark, path, lambda: CB.fit_calibrated(model_profile, stroke_forest(spark, base_dir)))
    scored = CB.calibrated_test_scores(model, model_profile)
    errors, rates = CB.squared_errors(scored), CB.reliability(scored)
    LOG.info("stroke calibration on the test part: %s, %s", errors.first().asDict(), [r.asDict() for r in rates.collect()])
    _write_report(errors, out_dir, "stroke_calibration_errors")
    _write_report(rates, out_dir, "stroke_calibration_rates")
    return scored


def release_anonymous_patients(spark, base_dir, out_dir=None, k: int = RL.GROUP_SIZE):
    """Patients for outside research, each alike in age band, gender and circumstances to ``k`` - 1 others.

    How many are released with each width of age band, and how many are withheld, is logged. With
    ``out_dir`` that report and the release table are written."""
    raw = _patients(spark, base_dir)
    groups = RL.release_widths(raw, k)
    report = groups.groupBy("width").agg(F.sum("patients").alias("patients")).orderBy(F.col("width").asc_nulls_last())
    LOG.info("patients released per width of age band: %s", [r.asDict() for r in report.collect()])
    released = RL.release_anonymous(raw, groups)
    _write_report(report, out_dir, "released_patients_report")
    if out_dir:
        released.write.parquet(f"{out_dir}/released_patients.parquet")
    return released


def match_stroke_controls(spark, base_dir, out_dir=None, ratio: int = 4):
    """Up to ``ratio`` controls of the same gender and age for every stroke case.

    How many cases get fewer is logged, and with ``out_dir`` written."""
    raw = _patients(spark, base_dir)
    short = CC.short_cases(raw, ratio)
    LOG.info("stroke cases with fewer than %d controls: %s", ratio, short.first().asDict())
    _write_report(short, out_dir, "stroke_controls_short")
    return CC.match_controls(raw, ratio)


def tune_stroke_svm(spark, base_dir, out_dir=None):
    """3-fold cross-validation of the linear SVM over 12 candidates, ranked by ROC AUC."""
    model_profile = _model(spark, base_dir)
    results, best = M.tune_svm(model_profile)
    report = M.test_report(M.svm_test_scores(best, model_profile), "raw_score")
    LOG.info("tuned svm on the test part: %s", report.first().asDict())
    _write_report(report, out_dir, "tuned_svm_report")
    return results


def tune_stroke_forest(spark, base_dir, out_dir=None):
    """5-fold cross-validation of the forest over depth and tree count, ranked by ROC AUC."""
    model_profile = _model(spark, base_dir)
    results, best = M.tune_forest(model_profile)
    report = M.test_report(M.forest_test_scores(best, model_profile), "probability")
    LOG.info("tuned forest on the test part: %s", report.first().asDict())
    _write_report(report, out_dir, "tuned_forest_report")
    _write_report(results.where("is_best"), out_dir, "tuned_forest_winner")
    return results


def tune_stroke_boosted(spark, base_dir, out_dir=None):
    """Hold-out tuning of boosted trees over 54 candidates, ranked by validation ROC AUC."""
    results, _, scored = M.tune_boosted(_model(spark, base_dir))
    report = M.test_report(scored, "probability")
    LOG.info("tuned boosted trees on the test part: %s", report.first().asDict())
    _write_report(report, out_dir, "tuned_boosted_report")
    return results


def formula_features(spark, base_dir, out_dir=None, formula: str = M.INTERACTION_FORMULA):
    """Sparse formula features of the model profile (id, label, features vector)."""
    return M.formula_frame(_model(spark, base_dir), formula)


# ---------------------------------------------------------------- patient feed stream


def _stream_dirs(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str]:
    """Output and checkpoint folders of one stream job over one feed, for the current code
    (and, for scoring jobs, the current model)."""
    source = table_path(base_dir, "patient_feed")
    version = code_fingerprint(FD, FH)
    if name in ("predictions", "batch_graph", "monitor"):
        version += ":" + M.model_path(spark, base_dir, "stroke_forest")
    root = workspace(spark, "streams", name, source, version)
    return f"{root}/data", f"{root}/checkpoint"


def _feed_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.table_stream(spark, table_path(base_dir, "patient_feed"))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def archive_patient_feed(spark, base_dir, out_dir=None):
    """Stream the feed table into the CSV archive (resuming from its checkpoint) and return the
    archived records."""
    data, ckpt = _stream_dirs(spark, base_dir, "archive")
    _run(FD.start_archive(_feed_stream(spark, base_dir), data, ckpt))
    return FD.read_archive(spark, data)


def merge_patient_feed(spark, base_dir, out_dir=None):
    """Stream the feed into the table of current patients, one row per id, and return that table."""
    data, ckpt = _stream_dirs(spark, base_dir, "patients")
    _run(FD.start_merge(_feed_stream(spark, base_dir), data, ckpt))
    return FD.read_patients(spark, data)


def combine_patient_sources(spark, base_dir, out_dir=None):
    """Patients of all three sources with one set of labels; with ``out_dir`` also written there as
    ``patients_combined.parquet``."""
    halves = [read_table(spark, base_dir, name) for name in ("patient_demographics", "patient_health")]
    combined = PS.combine_patient_sources(_patients(spark, base_dir), *halves, merge_patient_feed(spark, base_dir))
    if out_dir:
        combined.write.partitionBy("source").parquet(f"{out_dir}/patients_combined.parquet")
    return combined


def measure_feed_drift(spark, base_dir, out_dir=None):
    """Per feature of the stroke models, how far the feed's current patients are from the known ones."""
    known = P.model_profile(_patients(spark, base_dir), fill_bmi=False)
    return D.largest_gaps(known, merge_patient_feed(spark, base_dir), P.FEATURES)


def score_patient_feed(spark, base_dir, out_dir=None):
    """Stream the feed through the stored stroke forest into the prediction CSV and return it."""
    model = stroke_forest(spark, base_dir)
    data, ckpt = _stream_dirs(spark, base_dir, "predictions")
    _run(FD.start_scoring(_feed_stream(spark, base_dir), model, data, ckpt))
    return FD.read_predictions(spark, data)


def monitor_feed_predictions(spark, base_dir, out_dir=None):
    """Per hour of the feed, how well the stored stroke forest predicts the outcomes that lines carry."""
    model = stroke_forest(spark, base_dir)
    data, ckpt = _stream_dirs(spark, base_dir, "monitor")
    _run(FD.start_monitor(_feed_stream(spark, base_dir), model, data, ckpt))
    return FD.hourly_quality(FD.read_monitor(spark, data))


def feed_line_quality(spark, base_dir, out_dir=None):
    """Per feed: all lines, blank lines, lines with an unusable field, and valid lines, from the stream."""
    data, ckpt = _stream_dirs(spark, base_dir, "quality")
    _run(FD.start_quality(_feed_stream(spark, base_dir), data, ckpt))
    return spark.read.parquet(data).select("feed", "n_lines", "n_blank", "n_invalid", "n_valid")


def feed_arrivals_per_minute(spark, base_dir, out_dir=None):
    """Lines per feed and minute of arrival time, from a watermarked event-time stream, with the
    number of the feed's lines that came too late for the watermark."""
    data, ckpt = _stream_dirs(spark, base_dir, "arrivals")
    _run(FD.start_arrivals(_feed_stream(spark, base_dir), data, ckpt))
    return FD.with_late_lines(FD.read_arrivals(spark, data), read_table(spark, base_dir, "patient_feed"))


def feed_batch_graph_report(spark, base_dir, out_dir=None):
    """Per micro-batch graph reports of the scored feed (one row per non-empty batch)."""
    model = stroke_forest(spark, base_dir)
    data, ckpt = _stream_dirs(spark, base_dir, "batch_graph")
    _run(FD.start_batch_graph_report(_feed_stream(spark, base_dir), model, data, ckpt))
    if not path_exists(spark, data):
        return spark.createDataFrame([], FD.GRAPH_REPORT_SCHEMA)
    return spark.read.parquet(data)


def feed_predicted_graph_summary(spark, base_dir, out_dir=None):
    """Size of the patient-to-predicted-outcome graph over the whole scored stream."""
    predictions = score_patient_feed(spark, base_dir)
    archive = archive_patient_feed(spark, base_dir).select("line_id", "smoking_status")
    scored = predictions.join(archive, "line_id")
    vertices, edges = FD.prediction_graph(scored)
    comps = graph_ops.connected_components(vertices.select(F.col("vertex_id").alias("id")), edges)
    return graph_ops.graph_totals(vertices, edges, comps)


def feed_outages(spark, base_dir, out_dir=None):
    """Times in which a feed was silent for over a second, with the lines before and after."""
    data, ckpt = _stream_dirs(spark, base_dir, "spells")
    _run(FH.start_spells(_feed_stream(spark, base_dir), data, ckpt))
    return FH.outages(FH.read_stored(spark, data))


def pair_resent_records(spark, base_dir, out_dir=None):
    """Equal records of both feeds within ten minutes, and how far one feed lagged."""
    data, ckpt = _stream_dirs(spark, base_dir, "pairs")
    _run(FH.start_pairs(_feed_stream(spark, base_dir), data, ckpt))
    return FH.read_stored(spark, data)


def feed_record_changes(spark, base_dir, out_dir=None):
    """What each feed line changed in its patient's record."""
    data, ckpt = _stream_dirs(spark, base_dir, "history")
    _run(FH.start_history(_feed_stream(spark, base_dir), data, ckpt))
    return FH.record_changes(FH.read_stored(spark, data))


def feed_late_lines(spark, base_dir, out_dir=None):
    """Per feed, lines stamped earlier than a line read before them, and by how much."""
    return FR.late_lines(read_table(spark, base_dir, "patient_feed"))


def feed_resent_records(spark, base_dir, out_dir=None):
    """Per feed, parsed records that repeat a record read earlier on either feed."""
    return FR.resent_records(read_table(spark, base_dir, "patient_feed"))
