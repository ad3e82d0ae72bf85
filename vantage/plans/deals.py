"""Startup investments: clean company, round, staff and acquisition tables, and the reports on them.

The raw company file has one row per funding round with the company's columns
repeated.  ``run_company_preparation`` splits it into a company table and a
round table, which the reports read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.functions.text import iso_date, normalize_text
from vantage.operators import deals as D
from vantage.operators import quality as Q
from vantage.operators.forecast import outcome_probability
from vantage.operators.metrics import report_rows
from vantage.operators.ownership import ultimate_owners
from vantage.session import fresh_dir, materialize, store_tables
from vantage.sources.tables import read_table

COMPANY_COLUMNS = ["name", "category_code", "status", "founded_at", "closed_at", "domain", "network_username",
                   "country_code", "investment_rounds", "funding_rounds", "funding_total", "milestones"]
ROUND_COLUMNS = ["company_id", "funded_at", "funding_round_type", "raised_amount", "pre_money_valuation", "participants",
                 "is_first_round", "is_last_round"]
DATES = ["founded_at", "closed_at", "funded_at", "graduated_at", "acquired_at"]
STAFF_BANDS = [(1, 1, "single"), (2, 2, "small"), (3, 10, "medium"), (11, None, "large")]


def clean_columns(rows: DataFrame) -> DataFrame:
    """Read date texts as dates; strip and lower-case all other text."""
    def clean(name: str, kind: str) -> Column:
        if name in DATES:
            return iso_date(name).alias(name)
        return normalize_text(name).alias(name) if kind == "string" else F.col(name)

    return rows.select(*[clean(*column) for column in rows.dtypes])


def run_company_preparation(spark: SparkSession, root: str, out_path: str) -> dict[str, DataFrame]:
    """Write the tables that the raw company file splits into, each to a new folder below ``out_path``.

    ``companies``: one row per company.  ``rounds``: one row per funding round
    with its company.  ``set_aside``: raw rows that name no company.
    ``unreadable_dates``: date texts that gave no date, with their row counts.

    A row's company is ``company_id``, or ``company_id_incomplete`` where that
    is missing.  Where rows of one company or round differ, the largest value
    of each column counts.
    """
    raw = read_table(spark, root, "company_rounds")
    company = F.coalesce("company_id", "company_id_incomplete")
    rows = clean_columns(raw).withColumn("company_id", company)
    return store_tables({
        "companies": D.merge_entities(rows, "company_id", COMPANY_COLUMNS),
        "rounds": D.merge_entities(rows, "funding_round_id", ROUND_COLUMNS),
        "set_aside": raw.where(company.isNull()),
        "unreadable_dates": D.unreadable_dates(raw, [c for c in DATES if c in raw.columns]),
    }, out_path)


def startup_company_preparation(spark: SparkSession, root: str) -> DataFrame:
    """The clean company table, written together with the rounds and what was set aside."""
    return run_company_preparation(spark, root, fresh_dir(spark, "startups"))["companies"]


def acquired_companies(spark: SparkSession, root: str, companies: DataFrame) -> DataFrame:
    """Every acquisition with the bought company's attributes, null for companies not on file."""
    deals = clean_columns(read_table(spark, root, "acquisitions"))
    return deals.join(companies.withColumnRenamed("company_id", "acquired_company_id"), "acquired_company_id", "left")


def category_acquisition_prices(spark: SparkSession, root: str) -> DataFrame:
    """The seven company categories with the highest typical acquisition price, and how far prices spread."""
    deals = acquired_companies(spark, root, startup_company_preparation(spark, root)).select("category_code", "price_amount")
    return D.category_price_spread(materialize(deals, "deals"), "category_code", "price_amount").select(
        "category_code", "deals", F.col("median").alias("median_price"), "q1", "q3", "iqr")


def education_gap_by_company_size(spark: SparkSession, root: str) -> DataFrame:
    """Whether missing education records of staff depend on company size.

    A person lacks education if none of their rows names an institution.
    """
    people = read_table(spark, root, "startup_people").select("id", "company_id", "institution")
    educated = people.where(F.col("institution").isNotNull())
    return D.completeness_by_size(people, educated, "company_id", "id", "id", STAFF_BANDS).select(
        F.col("size_band").alias("size_group"), "companies", F.col("mean_no_education_share").alias("mean_gap"))


def yearly_round_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Median funding-round size per year, for years with more than 50 rounds of known size.

    Where rows of one round differ, the latest date and the largest amount count.
    """
    rounds = (read_table(spark, root, "company_rounds").where(F.col("funding_round_id").isNotNull())
              .groupBy("funding_round_id").agg(F.max(iso_date("funded_at")).alias("day"),
                                               F.max("raised_amount").alias("raised")))
    return D.yearly_median_volume(materialize(rounds, "rounds"), "day", "raised").select(
        "year", "rounds", F.col("median_amount").alias("median_raised"))


def deal_analysis(spark: SparkSession, root: str) -> DataFrame:
    """The whole investment analysis as long rows (report, key, metric, value).

    Keys are checked first: are rounds unique, and do staff and acquisitions
    name known companies?  The reports then cover round sizes by year, missing
    education by company size, and the companies an investor looks at, those
    that were funded, invested or were bought: funding by status, purchases at
    a token price and outliers among them, and prices by category.
    """
    tables = run_company_preparation(spark, root, fresh_dir(spark, "startups"))
    companies, rounds = tables["companies"], tables["rounds"]
    people = materialize(clean_columns(read_table(spark, root, "startup_people").select("id", "company_id", "institution")), "people")
    focus = companies.where("investment_rounds > 0 OR funding_rounds > 0 OR status = 'acquired'")
    deals = materialize(acquired_companies(spark, root, companies), "deals")
    token = materialize(D.token_price_deals(deals.select("acquired_company_id", "price_amount"), companies), "token_deals")

    overlap = ["left_only", "shared", "right_only", "left_coverage", "right_coverage"]
    known = companies.select("company_id")
    bought = deals.select(F.col("acquired_company_id").alias("company_id"))
    reports = [
        report_rows(Q.key_uniqueness(read_table(spark, root, "company_rounds"), "funding_round_id"), "key_funding_round_id", [],
                    ["non_null", "distinct_values", "repeated_values", "duplicate_share"]),
        report_rows(Q.key_overlap(people.select("company_id"), known, "company_id"), "people_vs_companies", [], overlap),
        report_rows(Q.key_overlap(bought, known, "company_id"), "acquired_vs_companies", [], overlap),
        report_rows(tables["set_aside"].agg(F.count("*").alias("rows")), "rows_without_company", [], ["rows"]),
        report_rows(tables["unreadable_dates"].groupBy("column_name").agg(F.sum("rows").alias("rows")), "unreadable_dates",
                    ["column_name"], ["rows"]),
        report_rows(Q.null_profile(companies), "company_nulls", ["column_name"], ["nulls", "null_share"]),
        report_rows(D.yearly_median_volume(rounds, "funded_at", "raised_amount"), "yearly_rounds", ["year"],
                    ["median_amount", "rounds"]),
        report_rows(D.completeness_by_size(people, people.where(F.col("institution").isNotNull()), "company_id", "id", "id"),
                    "education_completeness", ["size_band"], ["companies", "mean_no_education_share"]),
        report_rows(Q.numeric_summary(focus, ["funding_total"]), "focus_funding", ["column_name"],
                    ["count", "mean", "std", "min", "p25", "median", "p75", "max"]),
        report_rows(token.agg(F.count("*").alias("deals"), F.sum("funding_total").alias("funding_total")),
                    "token_price_deals", [], ["deals", "funding_total"]),
        report_rows(D.upper_outliers(token, "funding_total").agg(F.count("*").alias("deals"), F.min("upper_fence").alias("fence")),
                    "token_price_outliers", [], ["deals", "fence"]),
        report_rows(D.category_price_spread(deals, "category_code", "price_amount"), "category_price_spread", ["rank", "category_code"],
                    ["deals", "median", "q1", "q3", "iqr"]),
        report_rows(D.status_summary(focus, "status", "funding_rounds"), "status_summary", ["status"],
                    ["companies", "mean", "median", "max"]),
    ]
    return reduce(DataFrame.unionByName, reports)


def company_ultimate_owners(spark: SparkSession, root: str) -> DataFrame:
    """Who owns each acquired company directly, and who in the end, through chains of acquisitions.

    The latest acquisition of a company names its owner: missing and unreadable
    dates come first, and of equal dates the larger id is later.  Purchases of
    a company by itself don't count.
    """
    deals = read_table(spark, root, "acquisitions").where(F.col("acquiring_company_id") != F.col("acquired_company_id"))
    latest = F.max_by("acquiring_company_id", F.struct(iso_date("acquired_at"), "id"))
    return ultimate_owners(deals.groupBy(F.col("acquired_company_id").alias("company_id")).agg(latest.alias("owner_id")))


def acquisition_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The estimated probability that a company gets acquired, from its profile and funding rounds.

    Neither a company's own status nor its closing date enters its score.
    """
    tables = run_company_preparation(spark, root, fresh_dir(spark, "startups"))
    funding = tables["rounds"].groupBy("company_id").agg(
        F.count("*").alias("rounds"), F.max("participants").alias("participants"), F.max("pre_money_valuation").alias("valuation"))
    upto = lambda column, most: F.least(F.greatest(F.coalesce(column, F.lit(0)), F.lit(0)), F.lit(most))
    profile = {
        "funded": F.col("rounds").isNotNull(),
        "rounds": upto(F.col("rounds"), 5),
        "raised_digits": F.length(upto(F.col("funding_total"), 10**12).cast("string")),
        "investors": F.ceil(upto(F.col("participants"), 12) / 4),
        "valued": upto(F.col("valuation"), 1),
        "invests": upto(F.col("investment_rounds"), 1),
        "founding_known": F.col("founded_at").isNotNull(),
        "has_domain": F.col("domain").isNotNull(),
    }
    companies = tables["companies"].join(funding, "company_id", "left").select(
        "company_id", (F.col("status") == "acquired").alias("acquired"), *[value.alias(name) for name, value in profile.items()])
    return outcome_probability(companies, "company_id", "acquired", list(profile))
