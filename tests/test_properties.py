"""Generated purchase tables (ties, padding, nulls, repeated lines) against the result SQL, and
results that do not depend on how the input is partitioned."""

# Every row these tests build by hand (names, places, patients, feed lines) is made up for these tests.

from datetime import datetime, timedelta

import duckdb
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortflow.plans import sales as S
from cohortflow.sources.tables import TABLE_SCHEMAS

from tests.conftest import canonical

START = datetime(2021, 1, 1)
text = st.sampled_from(["Ann", "Bob", " Ann", "Bob ", "Cy", None])
place = st.sampled_from(["Peru", "Chile", " Peru", "Italy"])
payment = st.sampled_from(["Visa", "Amex", "Diners", " Visa", None])
minute = st.one_of(st.none(), st.integers(0, 60 * 24 * 3))
coord = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5, -3.0]))

sale = st.tuples(
    st.integers(1, 40),  # sale_id; repeated ids are rewritten below as exact copies
    minute,
    st.sampled_from(["Product1", "Product2"]),
    st.one_of(st.none(), st.sampled_from([10, 20, 30, 50])),
    payment,
    text,
    st.sampled_from(["Lima", "Cusco", "Rome"]),
    st.sampled_from(["North", "South"]),
    place,
    minute,
    minute,
    coord,
    coord,
)

PLANS = [
    "top_payment_by_state", "mid_frequency_payments", "newest_account_by_country", "latest_login_by_country",
    "top_city_by_country", "farthest_pair_by_country", "cheapest_payment_by_country", "sales_by_hour",
    "repeat_buyers", "multi_country_buyers", "top_country_by_day", "evening_revenue",
]


def materialise(rows):
    first = {}
    for r in rows:
        first.setdefault(r[0], r)
    out = []
    for r in rows:
        r = first[r[0]]
        ts = lambda m: None if m is None else START + timedelta(minutes=m)
        out.append((r[0], ts(r[1]), r[2], r[3], r[4], r[5], r[6], r[7], r[8], ts(r[9]), ts(r[10]), r[11], r[12]))
    return out


@pytest.mark.parametrize("plan", PLANS)
@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(sale, min_size=1, max_size=30))
def test_generated_purchases_match_sql(spark, plan, rows):
    data = materialise(rows)
    df = spark.createDataFrame(data, TABLE_SCHEMAS["purchases"])
    got = canonical(getattr(S, plan)(df).collect())
    frame = pd.DataFrame(data, columns=TABLE_SCHEMAS["purchases"].fieldNames())
    for c in ("transaction_ts", "account_created", "last_login"):
        frame[c] = pd.to_datetime(frame[c])
    frame["price"] = frame["price"].astype("Int64")
    con = duckdb.connect()
    con.register("purchases_frame", frame)
    con.sql("CREATE VIEW purchases AS SELECT * FROM purchases_frame")
    expected = canonical(con.sql(getattr(S, plan.upper() + "_SQL")).fetchall())
    assert got == expected


@pytest.mark.parametrize("plan", ["top_payment_by_state", "farthest_pair_by_country", "newest_account_by_country", "sales_count_by_payment_place"])
def test_results_do_not_depend_on_partitioning(spark, plan):
    from tests.conftest import data_dir

    raw = spark.read.schema(TABLE_SCHEMAS["purchases"]).parquet(data_dir("odd") + "/purchases.parquet")
    one = canonical(getattr(S, plan)(raw.coalesce(1)).collect())
    many = canonical(getattr(S, plan)(raw.repartition(17)).collect())
    assert one == many
