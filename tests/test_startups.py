"""The startup tables: what the preparation writes and what the analysis reports from it."""

import datetime as dt
import tempfile

import pytest

from vantage.plans import deals
from vantage.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def tables(spark):
    """A small raw delivery, made up for the test, with padded text, impossible dates and missing ids."""
    root = tempfile.mkdtemp(prefix="startups-")
    company = lambda name, cid, other, category, status, founded, total: [
        name, cid, other, category, status, founded, None, None, None, "usa", 0, 1, total, 0]
    funded = lambda i, day, amount: [i, day, "seed", amount, None, 1, 1, 0]
    none = [None] * 8
    rounds = [
        company(" Alpha ", 1, 1, "WEB", "acquired", " 2001-02-03 ", 500) + funded(10, "2005-01-01", 200),
        company("ALPHA", None, 1, None, "acquired", "2001-02-30", None) + funded(11, "n/a", 300),
        company("ALPHA", None, 1, None, "acquired", "2001-02-30", None) + funded(11, "n/a", 300),
        company("beta", 2, None, "\tweb", "operating", "", 0) + none,
        company("", 3, 3, "games", "closed", None, None) + funded(12, "2005-07-01", None),
        company("nobody", None, None, "web", "ipo", None, 9) + none,
    ]
    bought = [(1, 2, 1, None, 1, "2010-01-01"), (2, 1, 2, None, 90, "x"), (3, 1, 99, None, 70, None), (4, 2, 3, None, 10, None)]
    people = [(1, "a", "b", 1, None, 5, "MIT", "2000-01-01"), (1, "a", "b", 1, None, 6, None, None), (2, "c", "d", 1, None, None, None, None)]
    for name, rows in (("company_rounds", rounds), ("acquisitions", bought), ("startup_people", people)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def test_preparation_writes_four_tables(spark, tables):
    out = tempfile.mkdtemp(prefix="startups-out-")
    written = deals.run_company_preparation(spark, tables, out)
    companies = {r.company_id: r for r in spark.read.parquet(f"{out}/companies").collect()}
    assert sorted(companies) == [1, 2, 3]
    assert (companies[1].name, companies[1].category_code, companies[1].founded_at) == ("alpha", "web", dt.date(2001, 2, 3))
    assert (companies[2].category_code, companies[2].founded_at, companies[3].name) == ("web", None, "")
    rounds = {r.funding_round_id: (r.company_id, r.funded_at, r.raised_amount) for r in written["rounds"].collect()}
    assert rounds == {10: (1, dt.date(2005, 1, 1), 200), 11: (1, None, 300), 12: (3, dt.date(2005, 7, 1), None)}
    assert [r.name for r in written["set_aside"].collect()] == ["nobody"]
    assert {(r.column_name, r.text, r.rows) for r in written["unreadable_dates"].collect()} == {
        ("founded_at", "2001-02-30", 2), ("funded_at", "n/a", 2)}


def test_prices_by_category_leave_out_unknown_companies(spark, tables):
    rows = [tuple(r) for r in deals.category_acquisition_prices(spark, tables).collect()]
    assert rows == [("web", 2, 45.5, 23.25, 67.75, 44.5), ("games", 1, 10.0, 10.0, 10.0, 0.0)]


def test_analysis_reports_on_clean_tables(spark, tables):
    got = {(r.report, r.key, r.metric): r.value for r in deals.deal_analysis(spark, tables).collect()}
    assert got["acquired_vs_companies", "", "left_only"] == 1 and got["rows_without_company", "", "rows"] == 1
    assert got["unreadable_dates", "founded_at", "rows"] == 2
    assert (got["token_price_deals", "", "deals"], got["token_price_deals", "", "funding_total"]) == (1, 500)
    assert got["education_completeness", "2", "mean_no_education_share"] == 0.5
    assert got["category_price_spread", "1|web", "median"] == 45.5
    assert got["status_summary", "acquired", "companies"] == 1
