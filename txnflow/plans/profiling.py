"""Profiling jobs: column classes, categorical and numeric profiles, previews, histograms."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.functions.scalars import clip_upper as clip
from txnflow.operators import histogram as H
from txnflow.operators import profile as P
from txnflow.operators import sketches as S
from txnflow.plans.base import CURRENT_TXNS_CTE, raw_txns, txns

log = logging.getLogger(__name__)

HIST_BINS = 30
HIST_THRESHOLD = 500
DENSITY_POINTS = 200
PREVIEW_SEED = 7

# Columns of card_txns by class, for the SQL statements below.
_CATEGORICAL = [
    "card_last4", "merchant_name", "merchant_category", "merchant_country", "acq_country",
    "txn_type", "pos_entry_mode", "pos_condition_code", "card_present", "card_cvv",
    "entered_cvv", "card_exp", "is_fraud",
]
_NUMERIC = [
    "txn_id", "account_id", "customer_id", "merchant_id", "amount", "credit_limit",
    "available_money", "current_balance",
]

_CAT_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM card_txns" for c in _CATEGORICAL
)

PROFILE_CATEGORICAL_SQL = f"""WITH l AS ({_CAT_LONG}),
vc AS (SELECT column_name, value, count(*) AS n FROM l GROUP BY 1, 2),
top AS (
  SELECT column_name, value AS top, n AS freq FROM vc WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, encode(value)) = 1
)
SELECT vc.column_name,
       coalesce(sum(n) FILTER (WHERE value IS NOT NULL), 0)::BIGINT AS count,
       count(value)::BIGINT AS "unique",
       any_value(top.top) AS top,
       coalesce(any_value(top.freq), 0)::BIGINT AS freq,
       coalesce(sum(n) FILTER (WHERE value IS NULL OR value = ''), 0)::BIGINT AS null_or_empty
FROM vc LEFT JOIN top USING (column_name)
GROUP BY vc.column_name"""

_NUM_STATS = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}::DOUBLE) AS mean,
       stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min,
       quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50,
       quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max,
       count(DISTINCT {c})::BIGINT AS nunique, (count(*) - count({c}))::BIGINT AS null_count
FROM card_txns"""
    for c in _NUMERIC
)

PROFILE_NUMERIC_SQL = _NUM_STATS

DESCRIBE_TRANSACTIONS_SQL = f"""SELECT column_name, 'categorical' AS type_class, count, "unique", top, freq,
       null_or_empty, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min,
       NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max,
       NULL::BIGINT AS nunique, NULL::BIGINT AS null_count
FROM ({PROFILE_CATEGORICAL_SQL})
UNION ALL
SELECT column_name, 'numeric', count, NULL::BIGINT, NULL::VARCHAR, NULL::BIGINT, NULL::BIGINT,
       mean, std, min, q25, q50, q75, max, nunique, null_count
FROM ({PROFILE_NUMERIC_SQL})"""

CLIP_UPPER_SQL = f"""WITH {CURRENT_TXNS_CTE}
SELECT txn_id, amount, CASE WHEN amount > 500 THEN 500 ELSE amount END::DECIMAL(18, 2) AS clipped
FROM cur"""


def _histogram_sql(cap: bool) -> str:
    c = "least(amount, 500)" if cap else "amount"
    over = "bool_or(v > 500)" if cap else "false"
    return f"""WITH v AS (SELECT amount AS v, {c} AS c FROM card_txns WHERE amount IS NOT NULL),
r AS (SELECT min(c)::DOUBLE AS lo0, max(c)::DOUBLE AS hi0, {over} AS over FROM v),
e AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi, over FROM r),
b AS (SELECT least(floor((c::DECIMAL(38, 4) - lo::DECIMAL(38, 4)) * 30
                   / (hi::DECIMAL(38, 4) - lo::DECIMAL(38, 4))), 29)::INT AS bin,
             count(*) AS n, sum(v) AS total
      FROM v, e GROUP BY 1),
bins AS (SELECT range::INT AS bin FROM range(30))
SELECT bins.bin, lo + bins.bin * (hi - lo) / 30 AS bin_lo, lo + (bins.bin + 1) * (hi - lo) / 30 AS bin_hi,
       coalesce(n, 0)::BIGINT AS count, coalesce(total, 0)::DECIMAL(28, 2) AS total,
       (bins.bin = 29 AND over) AS is_overflow
FROM bins CROSS JOIN e LEFT JOIN b ON bins.bin = b.bin"""


HISTOGRAM_COUNTS_SQL = f"""SELECT bin, bin_lo, bin_hi, count, is_overflow FROM ({_histogram_sql(True)})"""
HISTOGRAM_TOTALS_SQL = f"""SELECT bin, bin_lo, bin_hi, total, is_overflow FROM ({_histogram_sql(True)})"""
HISTOGRAM_REPORT_SQL = f"""SELECT bin, bin_lo, bin_hi, count, total FROM ({_histogram_sql(False)})"""

DENSITY_CURVE_SQL = """WITH c AS (SELECT least(amount, 500)::DOUBLE AS c FROM card_txns WHERE amount IS NOT NULL),
s AS (SELECT count(*) AS n, min(c) AS lo, max(c) AS hi, stddev_samp(c) AS sd,
             stddev_samp(c) * pow(count(*), -0.2) AS h FROM c),
g AS (SELECT range::INT AS k, lo + range * (hi - lo) / 199 AS x, lo, hi, h FROM range(200), s)
SELECT k, x, ((hi - lo) / 30) / h * sum(exp(-0.5 * pow((x - c) / h, 2))) / sqrt(2 * pi()) AS density
FROM g, c GROUP BY k, x, lo, hi, h"""


def select_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Each column of the transaction table with its Spark type and class."""
    return P.column_classes(raw_txns(spark, folder))


def profile_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every text and boolean column of the raw table."""
    return P.profile_categorical(raw_txns(spark, folder))


def profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every numeric column of the raw table, with exact quartiles."""
    return P.profile_numeric(raw_txns(spark, folder))


def approx_profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric profile with approximate quartiles (rank error at most 0.1% of the count)."""
    return P.profile_numeric(raw_txns(spark, folder), quantiles="approx").select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max", "null_count"
    )


def describe(df: DataFrame) -> DataFrame:
    """One profile row per categorical or numeric column, in one table."""
    cat = P.profile_categorical(df).select(
        "column_name", F.lit("categorical").alias("type_class"), "count", "unique", "top", "freq",
        "null_or_empty",
    )
    num = P.profile_numeric(df).select(
        "column_name", F.lit("numeric").alias("type_class"), "count", "mean", "std", "min", "q25",
        "q50", "q75", "max", "nunique", "null_count",
    )
    return cat.unionByName(num, allowMissingColumns=True).select(
        "column_name", "type_class", "count", "unique", "top", "freq", "null_or_empty", "mean",
        "std", "min", "q25", "q50", "q75", "max", "nunique", "null_count",
    )


def describe_transactions(spark: SparkSession, folder: str, seed: int = PREVIEW_SEED) -> DataFrame:
    """The describe job: logs the row count and the twenty-row preview, returns the profiles."""
    raw = raw_txns(spark, folder)
    total = raw.count()
    log.info("card_txns rows: %d", total)
    rows = P.preview(raw, seed, 10, ["ingest_ts", "txn_id"]).collect()
    for r in rows:
        log.info("preview %s", r.asDict())
    return describe(raw)


def preview_rows(spark: SparkSession, folder: str, seed: int = PREVIEW_SEED) -> DataFrame:
    """Ten seeded random records followed by the ten earliest-arriving ones."""
    return P.preview(raw_txns(spark, folder), seed, 10, ["ingest_ts", "txn_id"])


def clip_upper(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction's amount capped at 500, missing amounts left missing."""
    cur = txns(spark, folder)
    dtype = cur.schema["amount"].dataType
    return cur.select(
        "txn_id", "amount", clip(F.col("amount"), F.lit(HIST_THRESHOLD).cast(dtype)).cast(dtype).alias("clipped")
    )


def histogram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts counted in 30 equal-width bins, amounts above 500 folded into the top bin."""
    return H.histogram(raw_txns(spark, folder), "amount", HIST_BINS, HIST_THRESHOLD).select(
        "bin", "bin_lo", "bin_hi", "count", "is_overflow"
    )


def histogram_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Money per bin: bins by the amount capped at 500, sums of the real amount."""
    return H.histogram(raw_txns(spark, folder), "amount", HIST_BINS, HIST_THRESHOLD).select(
        "bin", "bin_lo", "bin_hi", F.col("total").cast("decimal(28,2)").alias("total"), "is_overflow"
    )


def density_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density of amounts capped at 500 on 200 points, scaled to the 30-bin histogram."""
    return H.density_curve(raw_txns(spark, folder), "amount", DENSITY_POINTS, HIST_BINS, HIST_THRESHOLD)


def histogram_report(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """The uncapped amount histogram (counts and money per bin); the density curve of the same
    values is written beside it when ``out_path`` is given, else logged."""
    raw = raw_txns(spark, folder)
    density = H.density_curve(raw, "amount", DENSITY_POINTS, HIST_BINS, None)
    if out_path:
        density.write.mode("overwrite").parquet(f"{out_path}/density")
    else:
        log.info("density curve points: %d", density.count())
    return H.histogram(raw, "amount", HIST_BINS, None).select(
        "bin", "bin_lo", "bin_hi", "count", F.col("total").cast("decimal(28,2)").alias("total")
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 50th, 90th and 99th amount percentiles per merchant category."""
    return S.approx_quantiles_by(txns(spark, folder), "merchant_category", "amount", (0.5, 0.9, 0.99))


def approx_distinct_accounts_per_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct accounts per merchant (HyperLogLog++, 1% relative error)."""
    return S.approx_distinct_by(raw_txns(spark, folder), "merchant_id", "account_id")


def approx_heavy_merchants(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants carrying at least 1% of all transactions: the hot keys of per-merchant jobs."""
    return S.heavy_hitters(raw_txns(spark, folder), "merchant_id", 0.01)
