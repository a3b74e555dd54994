"""Reversal reconciliation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.operators import reversals as V
from txnflow.plans.base import CURRENT_TXNS_CTE, merchants, txns
from txnflow.session import materialize, work_path

_SIDES_SQL = f"""WITH {CURRENT_TXNS_CTE},
cand AS (SELECT * FROM cur WHERE txn_type IS DISTINCT FROM 'REVERSAL'
                             AND txn_type IS DISTINCT FROM 'ADDRESS_VERIFICATION'),
rev AS (SELECT * FROM cur WHERE txn_type = 'REVERSAL')"""

_MATCH_ON = """c.account_id IS NOT DISTINCT FROM r.account_id
  AND c.merchant_id IS NOT DISTINCT FROM r.merchant_id
  AND c.amount IS NOT DISTINCT FROM r.amount"""

FILTER_TXN_TYPE_SQL = f"""WITH {CURRENT_TXNS_CTE}
SELECT txn_id, txn_type,
       CASE WHEN txn_type = 'REVERSAL' THEN 'reversal'
            WHEN txn_type = 'ADDRESS_VERIFICATION' THEN 'excluded'
            ELSE 'candidate' END AS role
FROM cur"""

MATCH_REVERSALS_SQL = f"""{_SIDES_SQL}
SELECT c.txn_id, r.txn_id AS reversal_txn_id,
       coalesce(c.account_id, r.account_id) AS account_id,
       coalesce(c.merchant_id, r.merchant_id) AS merchant_id,
       coalesce(c.amount, r.amount) AS amount,
       CASE WHEN c.txn_id IS NOT NULL AND r.txn_id IS NOT NULL THEN 'both'
            WHEN c.txn_id IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS merge_reversal
FROM cand c FULL OUTER JOIN rev r ON {_MATCH_ON}"""

REVERSED_TXNS_SQL = f"""{_SIDES_SQL}
SELECT c.txn_id, r.txn_id AS reversal_txn_id, c.account_id, c.merchant_id, c.amount,
       c.txn_ts, c.txn_type, r.txn_ts AS reversal_ts
FROM cand c JOIN rev r ON {_MATCH_ON}"""

UNMATCHED_REVERSALS_SQL = f"""{_SIDES_SQL}
SELECT r.txn_id AS reversal_txn_id, r.account_id, r.merchant_id, r.amount, r.txn_ts AS reversal_ts
FROM rev r WHERE NOT EXISTS (SELECT 1 FROM cand c WHERE {_MATCH_ON})"""

UNREVERSED_TXNS_SQL = f"""{_SIDES_SQL}
SELECT c.txn_id, c.account_id, c.merchant_id, c.amount, c.txn_ts, c.txn_type
FROM cand c WHERE NOT EXISTS (SELECT 1 FROM rev r WHERE {_MATCH_ON})"""

RECONCILE_REVERSALS_SQL = f"""WITH m AS ({MATCH_REVERSALS_SQL}),
s(merge_reversal) AS (VALUES ('both'), ('left_only'), ('right_only'))
SELECT s.merge_reversal, count(m.merge_reversal)::BIGINT AS rows,
       coalesce(sum(m.amount), 0)::DECIMAL(28, 2) AS amount
FROM s LEFT JOIN m ON s.merge_reversal = m.merge_reversal
GROUP BY s.merge_reversal"""

REVERSAL_RATE_BY_MERCHANT_SQL = f"""{_SIDES_SQL},
rc AS (SELECT c.* FROM cand c WHERE EXISTS (SELECT 1 FROM rev r WHERE {_MATCH_ON})),
orphan AS (SELECT r.* FROM rev r WHERE NOT EXISTS (SELECT 1 FROM cand c WHERE {_MATCH_ON})),
ids AS (SELECT merchant_id FROM cand UNION SELECT merchant_id FROM rev),
nc AS (SELECT merchant_id, count(*) AS n FROM cand GROUP BY 1),
nr AS (SELECT merchant_id, count(*) AS n, sum(amount) AS amt FROM rc GROUP BY 1),
no AS (SELECT merchant_id, count(*) AS n FROM orphan GROUP BY 1)
SELECT i.merchant_id, m.merchant_name,
       coalesce(nc.n, 0)::BIGINT AS candidates, coalesce(nr.n, 0)::BIGINT AS reversed,
       coalesce(nr.amt, 0)::DECIMAL(28, 2) AS reversed_amount,
       coalesce(no.n, 0)::BIGINT AS orphan_reversals,
       CASE WHEN coalesce(nc.n, 0) = 0 THEN NULL ELSE coalesce(nr.n, 0)::DOUBLE / nc.n END
         AS reversed_share
FROM ids i LEFT JOIN merchants m ON i.merchant_id = m.merchant_id
LEFT JOIN nc ON i.merchant_id IS NOT DISTINCT FROM nc.merchant_id
LEFT JOIN nr ON i.merchant_id IS NOT DISTINCT FROM nr.merchant_id
LEFT JOIN no ON i.merchant_id IS NOT DISTINCT FROM no.merchant_id"""


def filter_txn_type(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction's role in reconciliation: reversal, candidate or excluded."""
    return txns(spark, folder).select("txn_id", "txn_type", V.type_role().alias("role"))


def match_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate-reversal pair on account, merchant and amount, plus the unmatched of each side."""
    return V.match_reversals(txns(spark, folder))


def reversed_txns(spark: SparkSession, folder: str) -> DataFrame:
    """Reversed transactions, once per matching reversal."""
    return V.reversed_pairs(txns(spark, folder))


def unmatched_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Reversals that match no transaction."""
    return V.unmatched_reversals(txns(spark, folder))


def unreversed_txns(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates that no reversal matches."""
    return V.unreversed(txns(spark, folder)).select(
        "txn_id", "account_id", "merchant_id", "amount", "txn_ts", "txn_type"
    )


def reconcile_reversals(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """The whole reversal job: write the reversed pairs, orphan reversals and unreversed
    transactions as tables, and report the rows and money of each match status.

    The summary is computed from per-key aggregates of both sides, so the pair count
    (sum of m*r over keys) never needs the pairs themselves.
    """
    # Read by three table writes and the summary: resolve the latest versions once.
    cur = materialize(txns(spark, folder))
    base = out_folder or work_path(spark, "reversals")
    V.reversed_pairs(cur).write.mode("overwrite").parquet(f"{base}/reversed_pairs")
    V.unmatched_reversals(cur).write.mode("overwrite").parquet(f"{base}/unmatched_reversals")
    V.unreversed(cur).write.mode("overwrite").parquet(f"{base}/unreversed_txns")

    key = list(V.DEFAULT_KEY)
    cand, rev = V.split_sides(cur)
    c = cand.groupBy(*key).agg(F.count("*").alias("m"))
    r = rev.groupBy(*key).agg(F.count("*").alias("r")).select(
        *[F.col(k).alias(f"_r_{k}") for k in key], "r"
    )
    cond = [c[k].eqNullSafe(r[f"_r_{k}"]) for k in key]
    j = c.join(r, cond, "full").select(
        F.coalesce(c["amount"], r["_r_amount"]).alias("amount"),
        F.coalesce("m", F.lit(0)).alias("m"),
        F.coalesce("r", F.lit(0)).alias("r"),
    )
    zero = F.lit(0).cast("decimal(28,2)")
    summary = j.agg(
        F.sum(F.col("m") * F.col("r")).alias("both_rows"),
        F.sum(F.when(F.col("r") > 0, F.col("amount") * F.col("m") * F.col("r"))).alias("both_amt"),
        F.sum(F.when(F.col("r") == 0, F.col("m"))).alias("left_rows"),
        F.sum(F.when(F.col("r") == 0, F.col("amount") * F.col("m"))).alias("left_amt"),
        F.sum(F.when(F.col("m") == 0, F.col("r"))).alias("right_rows"),
        F.sum(F.when(F.col("m") == 0, F.col("amount") * F.col("r"))).alias("right_amt"),
    )
    rows = F.array(*[
        F.struct(
            F.lit(status).alias("merge_reversal"),
            F.coalesce(F.col(f"{p}_rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.col(f"{p}_amt").cast("decimal(28,2)"), zero).alias("amount"),
        )
        for status, p in (("both", "both"), ("left_only", "left"), ("right_only", "right"))
    ])
    return summary.select(F.inline(rows))


def reversal_rate_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Per merchant: candidates, distinct reversed candidates and their money, orphan reversals."""
    cur = materialize(txns(spark, folder))
    cand, rev = V.split_sides(cur)
    zero = F.lit(0).cast("decimal(28,2)")
    c = cand.groupBy("merchant_id").agg(F.count("*").alias("candidates"))
    rc = V.reversed_candidates(cur).groupBy(F.col("merchant_id").alias("_rc_id")).agg(
        F.count("*").alias("reversed"), F.sum("amount").alias("reversed_amount")
    )
    o = V.unmatched_reversals(cur).groupBy(F.col("merchant_id").alias("_o_id")).agg(
        F.count("*").alias("orphan_reversals")
    )
    r_ids = rev.select(F.col("merchant_id").alias("_r_id")).distinct()
    out = c.join(r_ids, c["merchant_id"].eqNullSafe(r_ids["_r_id"]), "full").select(
        F.coalesce(c["merchant_id"], r_ids["_r_id"]).alias("merchant_id"), "candidates"
    )
    out = out.join(rc, out["merchant_id"].eqNullSafe(rc["_rc_id"]), "left").drop("_rc_id")
    out = out.join(o, out["merchant_id"].eqNullSafe(o["_o_id"]), "left").drop("_o_id")
    names = merchants(spark, folder).select("merchant_id", "merchant_name")
    out = out.join(names, "merchant_id", "left")
    cands = F.coalesce("candidates", F.lit(0)).cast("bigint")
    reversed_ = F.coalesce("reversed", F.lit(0)).cast("bigint")
    return out.select(
        "merchant_id",
        "merchant_name",
        cands.alias("candidates"),
        reversed_.alias("reversed"),
        F.coalesce(F.col("reversed_amount").cast("decimal(28,2)"), zero).alias("reversed_amount"),
        F.coalesce("orphan_reversals", F.lit(0)).cast("bigint").alias("orphan_reversals"),
        F.try_divide(reversed_.cast("double"), F.when(cands > 0, cands.cast("double"))).alias(
            "reversed_share"
        ),
    )
