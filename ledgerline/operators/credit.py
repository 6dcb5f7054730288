"""Credit-risk portfolio: generation, the report, score bands and segments.

Input columns: ``client_id, credit_score, income, debt, overdue``. Exact
medians use Spark's ``median`` aggregate, whose buffer holds one counter per
distinct value; scores have at most 551 distinct values, so the buffer is
bounded whatever the portfolio size. ``approx_median_credit_score`` is the
constant-memory alternative for unbounded columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import yes_no_flag
from ledgerline.operators.ordered import sum_before

# Value ranges of a generated portfolio, inclusive.
SCORE_RANGE = (300, 850)
INCOME_RANGE = (20_000, 200_000)
DEBT_RANGE = (0, 100_000)
OVERDUE_YES_SHARE = 0.3


def _uniform(id_col, seed: int, tag: str, lo: int, hi: int):
    """Uniform integer in [lo, hi] from a hash of (id, seed, tag): independent of
    partitioning, so the same seed gives the same rows on any cluster."""
    width = hi - lo + 1
    return (F.lit(lo) + F.pmod(F.xxhash64(id_col, F.lit(seed), F.lit(tag)), F.lit(width))).cast("bigint")


def generate_credit_clients(spark: SparkSession, n: int = 100_000, seed: int = 42,
                            partitions: int | None = None) -> DataFrame:
    """``n`` synthetic clients with ids 1..n, reproducible from ``seed``."""
    ids = spark.range(1, n + 1, numPartitions=partitions).withColumnRenamed("id", "client_id")
    cid = F.col("client_id")
    yes = F.pmod(F.xxhash64(cid, F.lit(seed), F.lit("overdue")), F.lit(1_000_000)) < int(OVERDUE_YES_SHARE * 1_000_000)
    return ids.select(
        cid,
        _uniform(cid, seed, "score", *SCORE_RANGE).alias("credit_score"),
        _uniform(cid, seed, "income", *INCOME_RANGE).alias("income"),
        _uniform(cid, seed, "debt", *DEBT_RANGE).alias("debt"),
        F.when(yes, F.lit("yes")).otherwise(F.lit("no")).alias("overdue"))


def credit_report(credit: DataFrame) -> DataFrame:
    """One row: status, exact median score, modal overdue value, sample size."""
    return credit.agg(
        F.lit("success").alias("status"),
        F.median("credit_score").cast("double").alias("median_credit_score"),
        F.mode("overdue", deterministic=True).alias("mode_overdue"),
        F.count(F.lit(1)).alias("sample_size"))


def report_json(report: DataFrame) -> DataFrame:
    """The report as one JSON object ``{status, metrics: {...}, sample_size}`` per row."""
    return report.select(F.to_json(F.struct(
        F.col("status"),
        F.struct("median_credit_score", "mode_overdue").alias("metrics"),
        F.col("sample_size"))).alias("report"))


CREDIT_REPORT_SQL = """
WITH m AS (
  SELECT overdue, count(*) AS n FROM credit_clients WHERE overdue IS NOT NULL GROUP BY overdue
  ORDER BY n DESC, overdue LIMIT 1)
SELECT 'success' AS status,
       (SELECT median(credit_score)::DOUBLE FROM credit_clients) AS median_credit_score,
       (SELECT overdue FROM m) AS mode_overdue,
       (SELECT count(*) FROM credit_clients) AS sample_size
"""


def median_credit_score(credit: DataFrame) -> DataFrame:
    return credit.agg(F.median("credit_score").cast("double").alias("median_credit_score"))


MEDIAN_CREDIT_SCORE_SQL = "SELECT median(credit_score)::DOUBLE AS median_credit_score FROM credit_clients"


def mode_overdue(credit: DataFrame) -> DataFrame:
    return credit.agg(F.mode("overdue", deterministic=True).alias("mode_overdue"))


MODE_OVERDUE_SQL = """
SELECT (SELECT overdue FROM credit_clients WHERE overdue IS NOT NULL GROUP BY overdue
        ORDER BY count(*) DESC, overdue LIMIT 1) AS mode_overdue
"""


def approx_median_credit_score(credit: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median in constant memory: rank error at most 1 / accuracy."""
    return credit.agg(F.percentile_approx("credit_score", 0.5, accuracy).cast("double").alias("approx_median"))


def _band_start(score):
    band = F.lit(300) + F.lit(50) * F.floor((score - F.lit(300)) / F.lit(50))
    return F.when(score == 850, F.lit(800)).otherwise(band).cast("int")


def overdue_rate_by_score_band(credit: DataFrame) -> DataFrame:
    """Clients, yes / no counts and overdue rate per 50-point score band."""
    flag = yes_no_flag(F.col("overdue"))
    banded = credit.filter(F.col("credit_score").isNotNull()).select(
        _band_start(F.col("credit_score")).alias("band_start"), flag.alias("_flag"))
    agg = banded.groupBy("band_start").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count(F.when(F.col("_flag") == "yes", 1)).alias("yes_count"),
        F.count(F.when(F.col("_flag") == "no", 1)).alias("no_count"))
    total = F.col("yes_count") + F.col("no_count")
    return agg.withColumn("overdue_rate", F.when(total > 0, F.col("yes_count") / total))


OVERDUE_RATE_BY_SCORE_BAND_SQL = """
WITH b AS (
  SELECT CAST(CASE WHEN credit_score = 850 THEN 800 ELSE 300 + 50 * floor((credit_score - 300) / 50) END AS INTEGER)
           AS band_start,
         lower(trim(overdue)) AS f
  FROM credit_clients WHERE credit_score IS NOT NULL)
SELECT band_start, count(*) AS clients,
       count(CASE WHEN f = 'yes' THEN 1 END) AS yes_count,
       count(CASE WHEN f = 'no' THEN 1 END) AS no_count,
       CASE WHEN count(CASE WHEN f IN ('yes', 'no') THEN 1 END) > 0
            THEN count(CASE WHEN f = 'yes' THEN 1 END)::DOUBLE / count(CASE WHEN f IN ('yes', 'no') THEN 1 END) END
         AS overdue_rate
FROM b GROUP BY band_start
"""


def debt_to_income_by_overdue(credit: DataFrame) -> DataFrame:
    """Clients, mean debt-to-income and mean score for overdue and on-time clients."""
    dti = F.when(F.col("debt").isNotNull() & (F.col("income") > 0), F.col("debt") / F.col("income"))
    return (credit.select(yes_no_flag(F.col("overdue")).alias("overdue_flag"), dti.alias("_dti"),
                          F.col("credit_score"))
            .groupBy("overdue_flag")
            .agg(F.count(F.lit(1)).alias("clients"), F.avg("_dti").alias("avg_dti"),
                 F.avg("credit_score").alias("avg_score")))


DEBT_TO_INCOME_BY_OVERDUE_SQL = """
SELECT CASE WHEN lower(trim(overdue)) IN ('yes', 'no') THEN lower(trim(overdue)) END AS overdue_flag,
       count(*) AS clients,
       avg(CASE WHEN debt IS NOT NULL AND income > 0 THEN debt::DOUBLE / income END) AS avg_dti,
       avg(credit_score) AS avg_score
FROM credit_clients GROUP BY 1
"""

# Risk segments, checked in this order: label, minimum score, maximum
# debt-to-income ratio, whether an overdue flag is allowed.
SEGMENT_RULES = [
    ("prime", 740, 0.35, False),
    ("near_prime", 670, 0.50, False),
    ("standard", 580, 1.00, True),
]


def credit_segments(credit: DataFrame) -> DataFrame:
    """One risk segment per client from score, debt-to-income and the overdue flag.

    ``prime``/``near_prime``/``standard`` follow ``SEGMENT_RULES``; any other
    client with a score is ``subprime``; a client missing score, income or
    debt is ``unscored``.
    """
    flag = yes_no_flag(F.col("overdue"))
    dti = F.when(F.col("income") > 0, F.col("debt") / F.col("income"))
    complete = F.col("credit_score").isNotNull() & dti.isNotNull()
    label = F.when(~complete, F.lit("unscored"))
    for name, min_score, max_dti, overdue_ok in SEGMENT_RULES:
        cond = (F.col("credit_score") >= min_score) & (dti <= max_dti)
        if not overdue_ok:
            cond = cond & (F.coalesce(flag, F.lit("no")) == "no")
        label = label.when(cond, F.lit(name))
    label = label.otherwise(F.lit("subprime"))
    return credit.select("client_id", "credit_score", dti.alias("debt_to_income"),
                         flag.alias("overdue_flag"), label.alias("segment"))


SCORECARD_FEATURES = ("credit_score", "income", "debt")


def credit_scorecard(credit: DataFrame, bins: int = 10) -> DataFrame:
    """How strongly score, income and debt separate overdue clients from the others, bin by bin.

    Clients without a yes or no in ``overdue`` are left out. Values go to ``bins`` bins of
    about equal size by the share of smaller values, so equal values share a bin; nulls
    form bin 0. ``woe`` is the weight of evidence of a bin, ``iv`` the information value
    of its feature. Clients are first counted by feature and value, and the counts of
    smaller values are added up over a range-partitioned order.
    """
    flag = yes_no_flag(F.col("overdue"))
    cells = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).cast("long").alias("value")) for name in SCORECARD_FEATURES])
    counts = (credit.select((flag == "yes").alias("_yes"), F.inline(cells)).where("_yes IS NOT NULL").groupBy("feature", "value")
              .agg(F.count_if("_yes").alias("yes_count"), F.count_if(~F.col("_yes")).alias("no_count")))
    counts = counts.withColumn("_known", F.when(F.col("value").isNull(), 0).otherwise(F.col("yes_count") + F.col("no_count")))
    placed = sum_before(counts, ["feature", "value"], "_known", "_before")
    features = placed.groupBy("feature").agg(F.min("_before").alias("_first"), F.sum("_known").alias("_n"),
                                             F.sum("yes_count").alias("_all_yes"), F.sum("no_count").alias("_all_no"))
    number = F.when(F.col("value").isNull(), 0).otherwise(1 + F.expr(f"{bins} * (_before - _first) div _n"))
    binned = (placed.join(features, "feature").groupBy("feature", number.cast("int").alias("bin"))
              .agg(F.min("value").alias("low"), F.max("value").alias("high"), F.sum("yes_count").alias("yes_count"),
                   F.sum("no_count").alias("no_count"), F.first("_all_yes").alias("_all_yes"), F.first("_all_no").alias("_all_no")))
    shares = (binned.withColumn("yes_share", F.try_divide("yes_count", "_all_yes")).withColumn("no_share", F.try_divide("no_count", "_all_no"))
              .withColumn("woe", F.when((F.col("yes_count") > 0) & (F.col("no_count") > 0), F.log(F.col("no_share") / F.col("yes_share")))))
    value = F.sum((F.col("no_share") - F.col("yes_share")) * F.col("woe")).over(Window.partitionBy("feature"))
    return shares.select("feature", "bin", "low", "high", "yes_count", "no_count", F.round("woe", 6).alias("woe"),
                         F.round(F.coalesce(value, F.lit(0.0)), 6).alias("iv"))


CREDIT_SCORECARD_SQL = """
WITH c AS (SELECT *, lower(trim(overdue)) = 'yes' AS yes FROM credit_clients WHERE lower(trim(overdue)) IN ('yes', 'no')),
v AS (SELECT 'credit_score' AS feature, credit_score AS value, yes FROM c
      UNION ALL SELECT 'income', income, yes FROM c UNION ALL SELECT 'debt', debt, yes FROM c),
r AS (SELECT *, rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST) - 1 AS below,
             count(value) OVER (PARTITION BY feature) AS n FROM v),
b AS (SELECT feature, CAST(CASE WHEN value IS NULL THEN 0 ELSE 1 + 10 * below // n END AS INTEGER) AS bin,
             min(value) AS low, max(value) AS high, count(*) FILTER (yes) AS yes_count, count(*) FILTER (NOT yes) AS no_count
      FROM r GROUP BY 1, 2),
s AS (SELECT *, yes_count / nullif((SELECT count(*) FROM c WHERE yes), 0) AS ys, no_count / nullif((SELECT count(*) FROM c WHERE NOT yes), 0) AS ns FROM b),
w AS (SELECT *, CASE WHEN yes_count > 0 AND no_count > 0 THEN ln(ns / ys) END AS woe FROM s)
SELECT feature, bin, low, high, yes_count, no_count, round(woe, 6) AS woe,
       round(coalesce(sum((ns - ys) * woe) OVER (PARTITION BY feature), 0), 6) AS iv
FROM w
"""
