"""Operators on small hand-made tables, including nulls, ties, repeats and empty groups."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from vantage.functions.calendar import season_of_month
from vantage.functions.text import normalize_text, snake_case_names
from vantage.operators import billing as B
from vantage.operators import quality as Q
from vantage.operators.cleaning import dedup_keep_smallest, impute_group_mean, trim_upper_quantile
from vantage.operators.metrics import cohort_retention, retention_curve, top_k
from vantage.operators.quantiles import discrete_percentile, linear_quantiles

D = dt.date


def test_snake_case_and_clash():
    assert snake_case_names(["Year of Release", " NA sales", "User Score"]) == \
        ["year_of_release", "na_sales", "user_score"]
    with pytest.raises(ValueError):
        snake_case_names(["Name", "name "])
    assert snake_case_names(["Name", "name "], {"name ": "title"}) == ["name", "title"]


def test_normalize_text_strips_tabs_and_newlines(spark):
    df = spark.createDataFrame([("\t RUB \n",), ("kzt",), (None,)], "c string")
    assert [r[0] for r in df.select(normalize_text("c")).collect()] == ["rub", "kzt", None]


def test_seasons_and_null_month(spark):
    df = spark.createDataFrame([(m,) for m in (12, 1, 3, 6, 9, None)], "m int")
    got = [r[0] for r in df.select(season_of_month(F.col("m"))).collect()]
    assert got == ["winter", "winter", "spring", "summer", "autumn", None]


def test_quantiles_linear_and_discrete(spark):
    df = spark.createDataFrame([(g, float(v)) for g, vs in (("a", [1, 2, 3, 4]), ("b", [5]))
                                for v in vs] + [("a", None)], "g string, v double")
    q = {r.g: r for r in linear_quantiles(df, "v", [0.5, 0.99], ["g"], ["med", "p99"]).collect()}
    assert q["a"].med == 2.5 and q["a"].p99 == pytest.approx(3.97) and q["b"].med == 5.0
    disc = df.groupBy("g").agg(discrete_percentile("v", 0.5).alias("m")).collect()
    assert {r.g: r.m for r in disc} == {"a": 2.0, "b": 5.0}


def test_trim_keeps_values_tied_with_limit(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 101)], "v double")
    assert trim_upper_quantile(df, "v", 0.99).count() == 99
    ties = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 3, 4)], "v double")
    assert trim_upper_quantile(ties, "v", 0.5).count() == 4


def test_dedup_keeps_smallest_id_with_null_columns(spark):
    df = spark.createDataFrame([(3, "u", None), (1, "u", None), (2, "v", 1.0)], "id long, u string, x double")
    assert sorted(r.id for r in dedup_keep_smallest(df, "id").collect()) == [1, 2]


def test_impute_group_mean_null_key_and_empty_group(spark):
    df = spark.createDataFrame([("EU", "PC", 2), ("EU", "PC", 4), ("EU", "PC", None), (None, "PC", None),
                                ("CIS", "Mac", None)], "region string, device string, pc int")
    got = sorted(impute_group_mean(df, "pc", ["region", "device"], "f").collect(), key=lambda r: (str(r.region), str(r.pc)))
    filled = {(r.region, r.pc): r.f for r in got}
    assert filled[("EU", None)] == 3.0 and filled[(None, None)] is None and filled[("CIS", None)] is None


def test_duplicate_report_counts_null_equal_rows(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "a")], "k long, v string")
    r = Q.duplicate_report(df).collect()[0]
    assert (r.rows, r.distinct_rows, r.surplus_copies, r.rows_in_duplicate_groups) == (4, 2, 2, 3)


def test_percentile_of_score_ties_averaged(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 2, 3)], "v double")
    got = {r.score: r.percentile for r in Q.percentile_of_score(df, "v", [2.0, 2.5, 0.0]).collect()}
    assert got == {2.0: 62.5, 2.5: 75.0, 0.0: 0.0}


def test_billing_examples(spark):
    wide = spark.createDataFrame([(1, D(2025, 5, 1), 409, 18429.3, None), (2, D(2025, 5, 1), 392, 14036.7, None),
                                  (3, D(2025, 5, 1), 159, 23233.8, 62), (4, D(2025, 5, 1), None, None, 3)],
                                 "user_id long, month date, minutes long, mb double, messages long")
    plans = spark.createDataFrame([(1, "smart"), (2, "smart"), (3, "ultra"), (4, None)], "user_id long, tariff string")
    money = [decimal.Decimal(x) for x in ("550", "3", "200", "3", "1950", "1", "150", "1")]
    tariffs = spark.createDataFrame(
        [("smart", 500, 15360, 50, *money[:4]), ("ultra", 3000, 30720, 1000, *money[4:])],
        "tariff_name string, minutes_included int, mb_per_month_included int, messages_included int, "
        "rub_monthly_fee decimal(12,2), rub_per_minute decimal(12,2), rub_per_gb decimal(12,2), "
        "rub_per_message decimal(12,2)")
    bills = {r.user_id: r for r in B.monthly_bill(wide, plans, tariffs).collect()}
    assert bills[1].gb_over == pytest.approx(2.9974, abs=1e-4)
    assert bills[1].cost == pytest.approx(1149.48, abs=0.02)
    assert bills[2].cost == 550 and bills[3].cost == 1950 and bills[4].cost is None


def test_usage_wide_keeps_unused_services_null(spark):
    calls = spark.createDataFrame([("c1", 1, D(2025, 1, 3), 0.0), ("c2", 1, D(2025, 1, 4), 1.2)],
                                  "id string, user_id long, call_date date, duration double")
    net = spark.createDataFrame([("i1", 2, D(2025, 2, 1), 0.0)], "id string, user_id long, session_date date, mb_used double")
    msgs = spark.createDataFrame([], "id string, user_id long, message_date date")
    wide = {r.user_id: r for r in B.usage_wide(B.usage_records(calls, net, msgs)).collect()}
    assert (wide[1].minutes, wide[1].mb, wide[1].messages) == (2, None, None)
    assert (wide[2].minutes, wide[2].mb) == (None, 0.0)
    active = B.activity_months(B.usage_wide(B.usage_records(calls, net, msgs))).collect()
    assert [r.user_id for r in active] == [1]


def test_retention_with_running_maximum(spark):
    rows = [(D(2026, 3, 1), D(2026, 3, 1), "u1"), (D(2026, 3, 2), D(2026, 3, 1), "u1"),
            (D(2026, 3, 2), D(2026, 3, 2), "u2"), (D(2026, 3, 4), D(2026, 3, 2), "u2"),
            (D(2026, 3, 4), D(2026, 3, 1), "u1"), (D(2026, 3, 20), D(2026, 3, 20), "late")]
    log = spark.createDataFrame(rows, "log_date date, first_date date, user_id string")
    curve = {r.day_since: (r.retained_users, r.retention_rate) for r in
             retention_curve(log, "user_id", "first_date", "log_date").collect()}
    assert curve == {0: (2, 1.0), 1: (1, 0.5), 2: (1, 0.5), 3: (1, 0.5)}
    cohorts = {r.day_since: r.retention_rate for r in cohort_retention(log, "user_id", "first_date", "log_date").collect()}
    assert cohorts[0] == 1.0 and cohorts[3] == 0.5


def test_top_k_tie_break_and_short_input(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", 5.0), ("c", None)], "k string, m double")
    got = [(r.rank, r.k) for r in top_k(df, "m", ["k"], 10).collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c")]


def test_trim_percentile_bounds_strict_and_nulls(spark):
    from vantage.operators.cleaning import trim_percentile_bounds
    rows = [(float(i), float(i) if i % 5 else None) for i in range(1, 101)]
    df = spark.createDataFrame(rows, "area double, rooms double")
    kept = trim_percentile_bounds(df, {"area": ("upper", 0.99), "rooms": ("upper", 0.99)}, keep_null=["rooms"])
    got = kept.collect()
    # area's discrete p99 is 99, so 99 and 100 drop; rooms' p99 over its 80 values is 99 as well.
    assert max(r.area for r in got) == 98.0
    assert len(got) == 98
    assert any(r.rooms is None for r in got)
    strict_nulls = trim_percentile_bounds(df, {"rooms": ("upper", 0.99)})
    assert strict_nulls.count() == 79
    strict_lower = trim_percentile_bounds(df, {"area": ("lower", 0.01)})
    assert strict_lower.agg(F.min("area")).first()[0] == 2.0


def test_dedup_keep_first_and_ambiguous_keys(spark):
    from vantage.operators.cleaning import dedup_keep_first, drop_ambiguous_keys
    df = spark.createDataFrame([("u", 3, "c"), ("u", 1, "a"), ("v", 2, "b"), ("w", 5, "x"), ("w", 5, "y")],
                               "k string, t int, v string")
    first = {r.k: r.v for r in dedup_keep_first(df, ["k"], ["t", "v"]).collect()}
    assert first == {"u": "a", "v": "b", "w": "x"}
    assert sorted(r.k for r in drop_ambiguous_keys(df, ["k"]).collect()) == ["v"]


def test_split_and_completeness_count_people_once(spark):
    from vantage.operators.deals import completeness_by_size, merge_entities
    wide = spark.createDataFrame([(1, "a", 10, 5.0), (1, "a", 11, 6.0), (2, "b", None, None)],
                                 "company_id long, name string, funding_round_id long, raised_amount double")
    companies = merge_entities(wide, "company_id", ["name"])
    rounds = merge_entities(wide, "funding_round_id", ["company_id", "raised_amount"])
    assert companies.count() == 2 and rounds.count() == 2
    people = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, None)], "id long, company_id long")
    # Person 1 has two education records; person 2 has none.
    education = spark.createDataFrame([(10, 1), (11, 1), (12, 3)], "id long, person_id long")
    got = {r.size_band: (r.companies, r.mean_no_education_share)
           for r in completeness_by_size(people, education, "company_id", "id", "person_id").collect()}
    assert got == {"2": (1, 0.5), "1": (1, 0.0), "3-10": (0, None), "11+": (0, None)}


def test_token_price_deals_and_category_spread(spark):
    from vantage.operators.deals import category_price_spread, token_price_deals
    companies = spark.createDataFrame([(1, 100.0), (2, 0.0), (3, 50.0)], "company_id long, funding_total double")
    acq = spark.createDataFrame([(1, 1, 0), (2, 2, 0), (3, 3, 1), (4, 1, 500)],
                                "id long, acquired_company_id long, price_amount long")
    assert sorted(r.id for r in token_price_deals(acq, companies).collect()) == [1, 3]
    deals = spark.createDataFrame([("x", float(v)) for v in (1, 2, 3, 4)] + [("y", float(v)) for v in (10, 10, 10)]
                                  + [("z", float(v)) for v in (2, 4)], "cat string, price double")
    top = [(r.rank, r.cat) for r in category_price_spread(deals, "cat", "price", 2).collect()]
    assert top == [(1, "y"), (2, "z")]
