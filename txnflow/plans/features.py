"""Feature preparation jobs over the current transactions, and thresholded-score metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.functions.scalars import ratio_or_zero, threshold_labels as to_labels
from txnflow.operators import features as X
from txnflow.plans.base import CURRENT_TXNS_CTE, txns
from txnflow.session import materialize

ONE_HOT_COLUMNS = ("txn_type", "pos_entry_mode", "merchant_category")
ONE_HOT_FIT_BEFORE = dt.datetime(2025, 10, 1)
NUMERIC = ("amount", "credit_limit", "available_money", "current_balance")
SHORT_NAMES = ("am", "cl", "av", "cb")
THRESHOLD = 0.05
METRIC_THRESHOLDS = (0.05, 0.5)

_LEVELS_LONG = " UNION ALL ".join(
    f"SELECT txn_id, txn_ts, '{c}' AS column_name, {c} AS level FROM cur" for c in ONE_HOT_COLUMNS
)


def _one_hot_sql(fit_filter: str, apply_filter: str) -> str:
    return f"""WITH {CURRENT_TXNS_CTE},
l AS ({_LEVELS_LONG}),
lv AS (
  SELECT column_name, level,
         (row_number() OVER (PARTITION BY column_name ORDER BY encode(level) NULLS LAST) - 1)::INT AS level_index,
         (count(*) OVER (PARTITION BY column_name))::INT AS n_levels
  FROM (SELECT DISTINCT column_name, level FROM l WHERE {fit_filter})
),
nl AS (SELECT DISTINCT column_name, n_levels FROM lv)
SELECT l.txn_id, l.column_name, l.level, lv.level_index, coalesce(nl.n_levels, 0)::INT AS n_levels
FROM l LEFT JOIN lv ON l.column_name = lv.column_name AND l.level IS NOT DISTINCT FROM lv.level
LEFT JOIN nl ON l.column_name = nl.column_name
WHERE {apply_filter}"""


ONE_HOT_ENCODE_SQL = _one_hot_sql("true", "true")
ONE_HOT_APPLY_SQL = _one_hot_sql("txn_ts < TIMESTAMP '2025-10-01'", "NOT (txn_ts < TIMESTAMP '2025-10-01')")

_MEDIANS = ", ".join(f"quantile_cont({c}::DOUBLE, 0.5) AS m_{c}" for c in NUMERIC)
_FILLED = ", ".join(f"coalesce({c}::DOUBLE, m_{c}) AS {c}" for c in NUMERIC)
_QUARTS = ", ".join(
    f"quantile_cont({c}, 0.25) AS a_{c}, quantile_cont({c}, 0.5) AS b_{c}, quantile_cont({c}, 0.75) AS c_{c}"
    for c in NUMERIC
)
_SCALED = ", ".join(
    f"({c} - b_{c}) / CASE WHEN c_{c} = a_{c} THEN 1 ELSE c_{c} - a_{c} END AS {c}" for c in NUMERIC
)

IMPUTE_MEDIAN_SQL = f"""WITH {CURRENT_TXNS_CTE},
m AS (SELECT {_MEDIANS} FROM cur)
SELECT txn_id, {_FILLED} FROM cur, m"""

ROBUST_SCALE_SQL = f"""WITH f AS ({IMPUTE_MEDIAN_SQL}),
q AS (SELECT {_QUARTS} FROM f)
SELECT txn_id, {_SCALED} FROM f, q"""


def _terms_sql() -> str:
    names = dict(zip(NUMERIC, SHORT_NAMES))
    parts = ["1.0::DOUBLE AS t_1"] + [f"{c} AS t_{names[c]}" for c in NUMERIC]
    for i, a in enumerate(NUMERIC):
        for b in NUMERIC[i:]:
            parts.append(f"{a} * {b} AS t_{names[a]}_{names[b]}")
    return ", ".join(parts)


PREPROCESS_NUMERIC_SQL = f"""WITH s AS ({ROBUST_SCALE_SQL})
SELECT txn_id, {_terms_sql()} FROM s"""

POLYNOMIAL_FEATURES_SQL = f"""WITH {CURRENT_TXNS_CTE}
SELECT txn_id, 1.0::DOUBLE AS p_1, amount::DOUBLE AS p_a, available_money AS p_b,
       amount::DOUBLE * amount::DOUBLE AS p_aa, amount::DOUBLE * available_money AS p_ab,
       available_money * available_money AS p_bb
FROM cur"""

THRESHOLD_LABELS_SQL = f"""WITH {CURRENT_TXNS_CTE}
SELECT txn_id, amount::DOUBLE / credit_limit AS score,
       CASE WHEN amount::DOUBLE / credit_limit >= 0.05 THEN 1 ELSE 0 END AS predicted
FROM cur"""

PRECISION_F1_SQL = f"""WITH {CURRENT_TXNS_CTE},
t(threshold) AS (VALUES (0.05), (0.5)),
p AS (SELECT threshold, CASE WHEN amount::DOUBLE / credit_limit >= threshold THEN 1 ELSE 0 END AS pred,
             CASE WHEN is_fraud THEN 1 ELSE 0 END AS act FROM cur, t),
c AS (SELECT threshold, count(*) FILTER (WHERE pred = 1 AND act = 1)::BIGINT AS tp,
             count(*) FILTER (WHERE pred = 1 AND act = 0)::BIGINT AS fp,
             count(*) FILTER (WHERE pred = 0 AND act = 1)::BIGINT AS fn FROM p GROUP BY threshold)
SELECT threshold::DOUBLE AS threshold, tp, fp, fn,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM c"""


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted levels of the three categorical columns and each transaction's position in them."""
    cur = txns(spark, folder)
    model = X.fit_one_hot(cur, ONE_HOT_COLUMNS)
    return model.positions(cur, "txn_id", ONE_HOT_COLUMNS)


def one_hot_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Levels learned before October 2025 applied to later transactions (unseen -> all zeros)."""
    cur = txns(spark, folder)
    fit_rows = cur.where(F.col("txn_ts") < F.lit(ONE_HOT_FIT_BEFORE))
    apply_rows = cur.where(~(F.col("txn_ts") < F.lit(ONE_HOT_FIT_BEFORE)))
    return X.fit_one_hot(fit_rows, ONE_HOT_COLUMNS).positions(apply_rows, "txn_id", ONE_HOT_COLUMNS)


def _numeric(cur: DataFrame) -> DataFrame:
    """The numeric columns as doubles, written once: fitting reads them several times."""
    return materialize(cur.select("txn_id", *[F.col(c).cast("double").alias(c) for c in NUMERIC]))


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """The four numeric columns with nulls filled by the column's interpolated median."""
    rows = _numeric(txns(spark, folder))
    return X.fit_median_imputer(rows, NUMERIC).transform(rows)


def robust_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Imputed numeric columns centred by the median and scaled by the interquartile range."""
    rows = _numeric(txns(spark, folder))
    filled = X.fit_median_imputer(rows, NUMERIC).transform(rows)
    return X.fit_robust_scaler(filled, NUMERIC).transform(filled)


def polynomial_features(spark: SparkSession, folder: str) -> DataFrame:
    """Amount and available money expanded to all degree-2 terms with a constant."""
    cur = txns(spark, folder).select(
        "txn_id", F.col("amount").cast("double").alias("a"), F.col("available_money").cast("double").alias("b")
    )
    terms = X.quadratic_terms(["a", "b"], ["a", "b"], prefix="p_", sep="")
    return cur.select("txn_id", *[e.alias(n) for n, e in terms.items()])


def preprocess_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Impute, robust-scale and expand the four numeric columns to 15 degree-2 terms."""
    rows = _numeric(txns(spark, folder))
    model = X.fit_numeric_preprocess(rows, NUMERIC, SHORT_NAMES)
    return model.transform(rows, keep=["txn_id"])


def _stand_in_score(cur: DataFrame) -> DataFrame:
    return cur.select(
        "txn_id", F.try_divide(F.col("amount").cast("double"), F.col("credit_limit")).alias("score"),
        F.col("is_fraud").cast("int").alias("label"),
    )


def threshold_labels(spark: SparkSession, folder: str) -> DataFrame:
    """A stand-in score (amount / credit limit) turned into a 0/1 prediction at 0.05."""
    s = _stand_in_score(txns(spark, folder))
    return s.select("txn_id", "score", to_labels(F.col("score"), THRESHOLD).alias("predicted"))


def precision_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and F1 of the fraud class for the stand-in score at thresholds 0.05 and 0.5,
    all thresholds from one aggregate."""
    s = _stand_in_score(txns(spark, folder))
    aggs = []
    for i, t in enumerate(METRIC_THRESHOLDS):
        p = F.col("score") >= F.lit(t)
        a = F.col("label") == 1
        aggs += [
            F.count_if(p & a).alias(f"tp{i}"),
            F.count_if(p & ~a).alias(f"fp{i}"),
            F.count_if(~F.coalesce(p, F.lit(False)) & a).alias(f"fn{i}"),
        ]
    wide = s.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(float(t)).alias("threshold"),
            F.col(f"tp{i}").cast("bigint").alias("tp"),
            F.col(f"fp{i}").cast("bigint").alias("fp"),
            F.col(f"fn{i}").cast("bigint").alias("fn"),
        )
        for i, t in enumerate(METRIC_THRESHOLDS)
    ])
    return wide.select(F.inline(rows)).select(
        "threshold", "tp", "fp", "fn",
        ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio_or_zero(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"),
    )
