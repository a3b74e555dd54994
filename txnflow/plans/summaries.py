"""Summary and enrichment jobs: counts, fraud rates, merchant and account views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow.operators import repeats as R
from txnflow.operators import reversals as V
from txnflow.plans.base import CURRENT_TXNS_CTE, merchants, raw_txns, txns
from txnflow.session import materialize, work_path

DEC0 = "decimal(28,2)"

ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS rows FROM card_txns"

FRAUD_RATE_BY_CALENDAR_SQL = f"""WITH {CURRENT_TXNS_CTE}
SELECT month(txn_ts)::INT AS month, ((dayofweek(txn_ts) + 6) % 7)::INT AS weekday,
       count(*)::BIGINT AS txns, count(*) FILTER (WHERE is_fraud)::BIGINT AS frauds,
       (count(*) FILTER (WHERE is_fraud))::DOUBLE / count(*) AS fraud_rate
FROM cur GROUP BY 1, 2"""

FRAUD_RATE_BY_CATEGORY_PRESENCE_SQL = f"""WITH {CURRENT_TXNS_CTE}
SELECT merchant_category, card_present, count(*)::BIGINT AS txns,
       count(*) FILTER (WHERE is_fraud)::BIGINT AS frauds,
       (count(*) FILTER (WHERE is_fraud))::DOUBLE / count(*) AS fraud_rate,
       coalesce(sum(amount) FILTER (WHERE is_fraud), 0)::DECIMAL(28, 2) AS fraud_amount
FROM cur GROUP BY 1, 2"""

TOP_MERCHANTS_BY_FRAUD_SQL = f"""WITH {CURRENT_TXNS_CTE},
per AS (
  SELECT merchant_id, count(*) FILTER (WHERE is_fraud)::BIGINT AS frauds,
         coalesce(sum(amount) FILTER (WHERE is_fraud), 0)::DECIMAL(28, 2) AS fraud_amount
  FROM cur GROUP BY merchant_id
)
SELECT (row_number() OVER (ORDER BY frauds DESC, fraud_amount DESC, p.merchant_id))::INT AS rank,
       p.merchant_id, m.merchant_name, frauds, fraud_amount
FROM per p LEFT JOIN merchants m ON p.merchant_id = m.merchant_id
WHERE frauds > 0
ORDER BY rank LIMIT 20"""

ACCOUNT_DAILY_ACTIVITY_SQL = f"""WITH {CURRENT_TXNS_CTE}
SELECT account_id, txn_ts::DATE AS event_date, count(*)::BIGINT AS txns,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
       count(DISTINCT merchant_id)::BIGINT AS merchants,
       count(*) FILTER (WHERE is_fraud)::BIGINT AS frauds,
       min(txn_ts) AS first_ts, max(txn_ts) AS last_ts
FROM cur GROUP BY 1, 2"""

ENRICH_WITH_MERCHANT_SQL = f"""WITH {CURRENT_TXNS_CTE}
SELECT c.txn_id, c.merchant_id, c.merchant_name AS raw_name, m.merchant_name AS canonical_name,
       m.category, m.country, m.is_online
FROM cur c LEFT JOIN merchants m ON c.merchant_id = m.merchant_id"""

MERCHANT_NAME_CONFORMANCE_SQL = r"""SELECT t.merchant_id,
       count(DISTINCT t.merchant_name)::BIGINT AS variants,
       count(*) FILTER (WHERE t.merchant_name = m.merchant_name)::BIGINT AS exact,
       count(*) FILTER (WHERE t.merchant_name <> m.merchant_name
         AND lower(regexp_replace(t.merchant_name, '^\s+|\s+$', '', 'g'))
           = lower(regexp_replace(m.merchant_name, '^\s+|\s+$', '', 'g')))::BIGINT AS folded,
       count(*) FILTER (WHERE m.merchant_name IS NULL OR t.merchant_name IS NULL
         OR lower(regexp_replace(t.merchant_name, '^\s+|\s+$', '', 'g'))
           <> lower(regexp_replace(m.merchant_name, '^\s+|\s+$', '', 'g')))::BIGINT AS mismatched
FROM card_txns t LEFT JOIN merchants m ON t.merchant_id = m.merchant_id
GROUP BY t.merchant_id"""

ENTITY_TARGET_RATE_SQL = f"""WITH {CURRENT_TXNS_CTE}
SELECT account_id, count(*)::BIGINT AS txns, count(*) FILTER (WHERE is_fraud)::BIGINT AS frauds,
       (count(*) FILTER (WHERE is_fraud))::DOUBLE / count(*) AS fraud_rate
FROM cur GROUP BY account_id"""

ATTACH_ENTITY_WEIGHT_SQL = f"""WITH {CURRENT_TXNS_CTE}
SELECT txn_id, account_id,
       avg(CASE WHEN is_fraud THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY account_id) AS weight
FROM cur"""

MERCHANT_RISK_SUMMARY_SQL = f"""WITH {CURRENT_TXNS_CTE},
seq AS (
  SELECT *, lag(amount) OVER w AS prev_amount, lag(txn_ts) OVER w AS prev_ts
  FROM cur WINDOW w AS (PARTITION BY account_id, merchant_id ORDER BY txn_ts, txn_id)
),
cand AS (SELECT * FROM cur WHERE txn_type IS DISTINCT FROM 'REVERSAL'
                             AND txn_type IS DISTINCT FROM 'ADDRESS_VERIFICATION'),
rev AS (SELECT * FROM cur WHERE txn_type = 'REVERSAL'),
rc AS (SELECT c.merchant_id, count(*) AS reversed FROM cand c
       WHERE EXISTS (SELECT 1 FROM rev r WHERE c.account_id IS NOT DISTINCT FROM r.account_id
         AND c.merchant_id IS NOT DISTINCT FROM r.merchant_id
         AND c.amount IS NOT DISTINCT FROM r.amount)
       GROUP BY c.merchant_id),
per AS (
  SELECT merchant_id, count(*)::BIGINT AS txns, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
         count(*) FILTER (WHERE is_fraud)::BIGINT AS frauds,
         count(*) FILTER (WHERE prev_amount = amount
           AND epoch_us(txn_ts) - epoch_us(prev_ts) < 60000000)::BIGINT AS repeats
  FROM seq GROUP BY merchant_id
)
SELECT p.merchant_id, m.merchant_name, p.txns, p.amount, p.frauds,
       p.frauds::DOUBLE / p.txns AS fraud_rate, p.repeats, coalesce(rc.reversed, 0)::BIGINT AS reversed
FROM per p LEFT JOIN merchants m ON p.merchant_id = m.merchant_id
LEFT JOIN rc ON p.merchant_id IS NOT DISTINCT FROM rc.merchant_id"""


def _frauds():
    return F.count_if(F.col("is_fraud")).cast("bigint")


def _fraud_amount():
    return F.coalesce(F.sum(F.when(F.col("is_fraud"), F.col("amount"))), F.lit(0)).cast(DEC0)


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of raw authorisation records as delivered (duplicates and re-sends included)."""
    return raw_txns(spark, folder).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def fraud_rate_by_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate per event month and weekday (Monday = 0)."""
    return (
        txns(spark, folder)
        .groupBy(F.month("txn_ts").alias("month"), F.weekday("txn_ts").alias("weekday"))
        .agg(F.count("*").alias("txns"), _frauds().alias("frauds"))
        .withColumn("fraud_rate", F.col("frauds") / F.col("txns"))
    )


def fraud_rate_by_category_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate and fraud money per merchant category and card presence."""
    return (
        txns(spark, folder)
        .groupBy("merchant_category", "card_present")
        .agg(F.count("*").alias("txns"), _frauds().alias("frauds"), _fraud_amount().alias("fraud_amount"))
        .select(
            "merchant_category", "card_present", "txns", "frauds",
            (F.col("frauds") / F.col("txns")).alias("fraud_rate"), "fraud_amount",
        )
    )


def top_merchants_by_fraud(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The merchants with the most fraud transactions (a top-k report), with their fraud money."""
    per = (
        txns(spark, folder)
        .groupBy("merchant_id")
        .agg(_frauds().alias("frauds"), _fraud_amount().alias("fraud_amount"))
        .where("frauds > 0")
    )
    order = [F.desc("frauds"), F.desc("fraud_amount"), F.asc("merchant_id")]
    # orderBy + limit plans as a distributed top-k: each partition keeps its best `top` rows.
    best = per.orderBy(*order).limit(top)
    names = merchants(spark, folder).select("merchant_id", "merchant_name")
    ranked = best.join(names, "merchant_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast("int")
    )
    return ranked.select("rank", "merchant_id", "merchant_name", "frauds", "fraud_amount")


def account_daily_activity_frame(cur: DataFrame) -> DataFrame:
    return cur.groupBy("account_id", F.to_date("txn_ts").alias("event_date")).agg(
        F.count("*").alias("txns"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(DEC0).alias("amount"),
        F.count_distinct("merchant_id").alias("merchants"),
        _frauds().alias("frauds"),
        F.min("txn_ts").alias("first_ts"),
        F.max("txn_ts").alias("last_ts"),
    )


def account_daily_activity(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Per account and event day: transactions, money, distinct merchants, frauds, first/last time.

    The fact table is written partitioned by ``event_date`` and returned as read back.
    """
    path = out_path or work_path(spark, "account_daily_activity")
    # Range-partitioning on the date gives each task a run of whole dates, so each date
    # directory gets few files instead of one per task.
    facts = account_daily_activity_frame(txns(spark, folder))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    facts.repartitionByRange(n, "event_date").write.mode("overwrite").partitionBy("event_date").parquet(path)
    back = spark.read.parquet(path)
    return back.select(
        "account_id", "event_date", "txns", "amount", "merchants", "frauds", "first_ts", "last_ts"
    )


def enrich_with_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction with the merchant master's canonical name, category, country, online flag."""
    m = merchants(spark, folder).select(
        "merchant_id",
        F.col("merchant_name").alias("canonical_name"),
        "category",
        "country",
        "is_online",
    )
    return (
        txns(spark, folder)
        .select("txn_id", "merchant_id", F.col("merchant_name").alias("raw_name"))
        .join(m, "merchant_id", "left")
        .select("txn_id", "merchant_id", "raw_name", "canonical_name", "category", "country", "is_online")
    )


def _fold(c):
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def merchant_name_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant, rows whose sent name is exactly canonical, canonical after trimming and
    lower-casing, or different; plus the number of distinct names sent.

    Rows are first reduced to (merchant, sent name) counts, so the comparison and the join with
    the master touch one row per name variant, not per transaction.
    """
    variants = raw_txns(spark, folder).groupBy("merchant_id", "merchant_name").agg(
        F.count("*").alias("n")
    )
    m = merchants(spark, folder).select("merchant_id", F.col("merchant_name").alias("canonical"))
    j = variants.join(m, "merchant_id", "left")
    exact = F.col("merchant_name") == F.col("canonical")
    folded = ~exact & (_fold(F.col("merchant_name")) == _fold(F.col("canonical")))
    return j.groupBy("merchant_id").agg(
        F.count("merchant_name").alias("variants"),
        F.coalesce(F.sum(F.when(exact, F.col("n"))), F.lit(0)).cast("bigint").alias("exact"),
        F.coalesce(F.sum(F.when(folded, F.col("n"))), F.lit(0)).cast("bigint").alias("folded"),
        F.coalesce(
            F.sum(F.when(~F.coalesce(exact | folded, F.lit(False)), F.col("n"))), F.lit(0)
        ).cast("bigint").alias("mismatched"),
    )


def entity_target_rate_frame(cur: DataFrame, key: str = "account_id", target: str = "is_fraud") -> DataFrame:
    return cur.groupBy(key).agg(
        F.count("*").alias("txns"), F.count_if(F.col(target)).cast("bigint").alias("frauds")
    ).withColumn("fraud_rate", F.col("frauds") / F.col("txns"))


def entity_target_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's fraud rate: the share of its transactions labelled fraud."""
    return entity_target_rate_frame(txns(spark, folder))


def attach_entity_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction with its account's fraud rate as a sampling weight.

    The rate is aggregated per account and joined back, which keeps a very active account's
    rows spread over many tasks (a window per account would not).
    """
    cur = txns(spark, folder)
    rates = entity_target_rate_frame(cur).select("account_id", F.col("fraud_rate").alias("weight"))
    return cur.select("txn_id", "account_id").join(rates, "account_id").select(
        "txn_id", "account_id", "weight"
    )


def merchant_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant: volume, money, fraud rate, repeated charges (< 60 s) and reversed transactions."""
    cur = materialize(txns(spark, folder))
    flagged = R.flag_repeats(cur, 60)
    per = flagged.groupBy("merchant_id").agg(
        F.count("*").alias("txns"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(DEC0).alias("amount"),
        _frauds().alias("frauds"),
        F.count_if("repeated").cast("bigint").alias("repeats"),
    )
    rc = V.reversed_candidates(cur).groupBy(F.col("merchant_id").alias("_rc_id")).agg(
        F.count("*").alias("reversed")
    )
    names = merchants(spark, folder).select("merchant_id", "merchant_name")
    out = per.join(rc, per["merchant_id"].eqNullSafe(rc["_rc_id"]), "left").drop("_rc_id")
    out = out.join(names, "merchant_id", "left")
    return out.select(
        "merchant_id", "merchant_name", "txns", "amount", "frauds",
        (F.col("frauds") / F.col("txns")).alias("fraud_rate"), "repeats",
        F.coalesce("reversed", F.lit(0)).cast("bigint").alias("reversed"),
    )


CVV_MISMATCH_BY_CATEGORY_SQL = f"""WITH {CURRENT_TXNS_CTE}
SELECT merchant_category, count(*)::BIGINT AS txns,
       count(entered_cvv)::BIGINT AS cvv_entered,
       count(*) FILTER (WHERE entered_cvv <> card_cvv)::BIGINT AS cvv_mismatch,
       count(*) FILTER (WHERE entered_cvv <> card_cvv AND is_fraud)::BIGINT AS mismatch_frauds,
       CASE WHEN count(*) FILTER (WHERE entered_cvv <> card_cvv) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE entered_cvv <> card_cvv AND is_fraud))::DOUBLE
                 / count(*) FILTER (WHERE entered_cvv <> card_cvv) END AS mismatch_fraud_rate,
       CASE WHEN count(*) FILTER (WHERE entered_cvv = card_cvv) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE entered_cvv = card_cvv AND is_fraud))::DOUBLE
                 / count(*) FILTER (WHERE entered_cvv = card_cvv) END AS match_fraud_rate
FROM cur GROUP BY merchant_category"""


def cvv_mismatch_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant category: how often the entered security code differs from the one on file,
    and the fraud rate of mismatched versus matching entries (a classic card-not-present
    fraud signal)."""
    cur = txns(spark, folder)
    mismatch = F.col("entered_cvv") != F.col("card_cvv")
    match = F.col("entered_cvv") == F.col("card_cvv")
    per = cur.groupBy("merchant_category").agg(
        F.count(F.lit(1)).alias("txns"),
        F.count("entered_cvv").alias("cvv_entered"),
        F.count_if(mismatch).alias("cvv_mismatch"),
        F.count_if(mismatch & F.col("is_fraud")).alias("mismatch_frauds"),
        F.count_if(match).alias("_match"),
        F.count_if(match & F.col("is_fraud")).alias("_match_frauds"),
    )
    return per.select(
        "merchant_category", "txns", "cvv_entered", "cvv_mismatch", "mismatch_frauds",
        F.try_divide(F.col("mismatch_frauds").cast("double"), F.when(F.col("cvv_mismatch") > 0, F.col("cvv_mismatch").cast("double"))).alias("mismatch_fraud_rate"),
        F.try_divide(F.col("_match_frauds").cast("double"), F.when(F.col("_match") > 0, F.col("_match").cast("double"))).alias("match_fraud_rate"),
    )
