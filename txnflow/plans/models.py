"""Model jobs: fit and score, cross-validation, grid search and model selection over
expanding account folds."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow.operators import models as M
from txnflow.operators import scoring
from txnflow.operators import splits as S
from txnflow.plans.base import txns
from txnflow.plans.features import NUMERIC, SHORT_NAMES, THRESHOLD
from txnflow.plans.risk import fraud_reports
from txnflow.plans.splits import K_SPLITS, ranked_accounts
from txnflow.session import materialize, work_path
from txnflow.sources.tables import read_table

log = logging.getLogger(__name__)


def numeric_features(features: dict[str, str]) -> list[Column]:
    """Feature columns as doubles, from their names and SQL."""
    return [F.expr(sql).cast("double").alias(name) for name, sql in features.items()]


class FoldData:
    """The current transactions with their account rank, features and 0/1 label, written once and sliced per fold.

    Accounts between two folds' starts lie in a folder of their own (``part``), so a fold reads only its own rows and,
    of those, only the columns it uses."""

    def __init__(self, spark: SparkSession, folder: str, features: dict[str, str] | None = None):
        cur = txns(spark, folder)
        ranks, n = ranked_accounts(cur)
        plan = S.fold_plan(n, K_SPLITS)
        part = reduce(Column.__add__, [(F.col("rank") >= f.start).cast("int") for f in plan])
        rows = cur.join(ranks.select("account_id", "rank"), "account_id").select(
            "txn_id", *numeric_features(features or {c: c for c in NUMERIC}), F.col("is_fraud").cast("int").alias("label"), part.alias("part")
        )
        path = work_path(spark, "folds")
        rows.write.partitionBy("part").parquet(path)
        self.rows = spark.read.schema(rows.schema).parquet(path)

    def sets(self, fold: int) -> tuple[DataFrame, DataFrame]:
        part = F.col("part")
        return self.rows.where(part <= fold), self.rows.where(part == fold + 1)


def fit_and_score(spark: SparkSession, folder: str) -> DataFrame:
    """Fit preprocessing and least squares on the last fold's train accounts; score its test
    transactions (score >= 0.05 flags fraud)."""
    data = FoldData(spark, folder)
    train, test = data.sets(K_SPLITS - 1)
    run = M.fit_run(train, NUMERIC, SHORT_NAMES, "least_squares", {"fit_intercept": True, "reg_param": 0.0})
    return M.score_rows(run, test, ["txn_id"], THRESHOLD)


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Per-fold precision and F1 of the least-squares model over five expanding account folds,
    plus fold -1 holding their unweighted means."""
    data = FoldData(spark, folder)
    res = M.cross_validate(
        data.sets, range(K_SPLITS), NUMERIC, SHORT_NAMES, "least_squares",
        {"fit_intercept": True, "reg_param": 0.0}, THRESHOLD,
    )
    rows = res + [(-1, sum(r[1] for r in res) / len(res), sum(r[2] for r in res) / len(res))]
    return spark.createDataFrame(rows, "fold int, precision double, f1 double")


def run_grid(
    spark: SparkSession, folder: str, grids: dict | None = None, keep_models: bool = False, parallelism: int = 4
):
    """Cross-validate every parameter combination of every model. Returns the per-run fold
    metrics and, when asked, the last fold's fitted run of each combination.

    Every (model, combination, fold) is an independent fit with its own preprocessing; up to
    ``parallelism`` of them are submitted at once from driver threads, each a distributed job
    (as MLlib's CrossValidator does with its ``parallelism``)."""
    data = FoldData(spark, folder)
    grids = grids if grids is not None else M.DEFAULT_GRIDS
    tasks = [
        (model, idx, params, f)
        for model, grid in grids.items()
        for idx, params in enumerate(M.param_combinations(grid))
        for f in range(K_SPLITS)
    ]

    def one(task):
        model, idx, params, f = task
        train, test = data.sets(f)
        run = M.fit_run(train, NUMERIC, SHORT_NAMES, model, params)
        m = M.confusion(M.score_rows(run, test, ["label"], THRESHOLD)).first()
        row = (model, idx, M.params_json(params), f, float(m["precision"]), float(m["f1"]))
        return row, (run if keep_models and f == K_SPLITS - 1 else None)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(one, tasks))
    metrics = [row for row, _ in results]
    fitted = {(row[0], row[2]): run for row, run in results if run is not None}
    schema = "model string, param_index int, params string, fold int, precision double, f1 double"
    return spark.createDataFrame(metrics, schema), fitted


def _means(fold_metrics: DataFrame) -> DataFrame:
    return fold_metrics.groupBy("model", "param_index", "params").agg(
        F.avg("precision").alias("mean_precision"), F.avg("f1").alias("mean_f1")
    )


def grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fold precision and F1 for every model and parameter combination."""
    fold_metrics, _ = run_grid(spark, folder)
    return _means(fold_metrics).select("model", "params", "mean_precision", "mean_f1")


def _best(means: DataFrame) -> DataFrame:
    def pick(metric: str) -> DataFrame:
        w = Window.partitionBy("model").orderBy(F.desc(metric), F.asc("param_index"))
        return means.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
            "model", F.col(metric).alias(f"best_{metric.removeprefix('mean_')}"),
            F.col("params").alias(f"best_{metric.removeprefix('mean_')}_params"),
        )

    return pick("mean_precision").join(pick("mean_f1"), "model").select(
        "model", "best_precision", "best_precision_params", "best_f1", "best_f1_params"
    )


def best_params(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, the combination with the best mean precision and, separately, the best mean F1
    (ties to the combination first in grid order)."""
    fold_metrics, _ = run_grid(spark, folder)
    return _best(_means(fold_metrics))


def model_selection(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """The whole selection job: grid search, per-run fold metrics written to a results table,
    each best combination's preprocessing and model saved, and each model's true best reported."""
    base = out_path or work_path(spark, "model_selection")
    fold_metrics, fitted = run_grid(spark, folder, keep_models=True)
    fold_metrics.write.mode("overwrite").parquet(f"{base}/fold_metrics")
    best = _best(_means(spark.read.parquet(f"{base}/fold_metrics")))
    for r in best.collect():
        for kind in ("precision", "f1"):
            key = (r["model"], r[f"best_{kind}_params"])
            fitted[key].save(spark, f"{base}/models/{r['model']}/best_{kind}")
    return best


# Features by name, as SQL over a transaction; flags count as 0/1.
FRAUD_FEATURES = {c: c for c in ("amount", "credit_limit", "available_money", "current_balance", "card_present")} | {
    "cvv_mismatch": "coalesce(entered_cvv <> card_cvv, false)"
}
SEARCH_THRESHOLD = 0.02
CANDIDATES = (
    scoring.Candidate("segment_rate", ("card_present", "cvv_mismatch"), {"weight": [0, 100]}, scoring.fit_segment_rates),
    scoring.Candidate("ridge", ("amount", "available_money", "card_present", "cvv_mismatch"), {"degree": [1, 2]}, scoring.fit_ridge),
)


def supplied_model_search(spark: SparkSession, folder: str, candidates=CANDIDATES, threshold: float = SEARCH_THRESHOLD) -> DataFrame:
    """Search the caller's models, features and grids over five expanding account folds."""
    data = FoldData(spark, folder, FRAUD_FEATURES)
    found = scoring.search(data.sets, K_SPLITS, candidates, threshold)
    return spark.createDataFrame(found, "model string, params string, mean_precision double, mean_f1 double")


def score_months(current: DataFrame, chargebacks: DataFrame, path: str, parallelism: int = 4) -> tuple[DataFrame, DataFrame]:
    """Score each month's transactions, the first month's excepted, by a model fitted on what was known when the month began.

    Returns the transactions with the time ``known_ts`` of their first fraud report, and ``label, money, score, month``.
    The models are saved below ``path``/models by month, the rows below ``path``/rows and their scores below ``path``/scores."""
    spark = current.sparkSession
    known = current.join(fraud_reports(chargebacks), "txn_id", "left").select(
        "txn_id", "txn_ts", "known_ts", "is_fraud", F.trunc("txn_ts", "month").alias("month"),
        F.col("amount").cast("decimal(18,2)").alias("money"), *numeric_features(FRAUD_FEATURES),
    )
    # By month, so that each model reads only the months before its own.
    known.hint("rebalance", "month").write.partitionBy("month").parquet(f"{path}/rows")
    rows = spark.read.schema(known.schema).parquet(f"{path}/rows")
    months = [r["month"] for r in rows.where("month IS NOT NULL").select("month").distinct().orderBy("month").collect()]

    def one(month) -> None:
        known = F.coalesce(F.col("known_ts") < F.lit(month), F.lit(False)).cast("int")
        train = rows.where(F.col("month") < F.lit(month)).withColumn("label", known)
        model = scoring.fit_ridge(train, list(FRAUD_FEATURES), {})
        model.save(spark, f"{path}/models/{month}")
        test = model.transform(rows.where(F.col("month") == F.lit(month)))
        test.select(F.col("is_fraud").cast("int").alias("label"), "money", "score").write.parquet(f"{path}/scores/month={month}")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(one, months[1:]))
    schema = "label int, money decimal(18,2), score double, month date"
    if not months[1:]:
        return rows, spark.createDataFrame([], schema)
    return rows, spark.read.schema(schema).parquet(f"{path}/scores")


def backtest(current: DataFrame, chargebacks: DataFrame, path: str, parallelism: int = 4) -> DataFrame:
    """Each month's model, fitted on what was known when the month began and tested on the month.

    ``path`` gets the models and scores of :func:`score_months`."""
    rows, scored = score_months(current, chargebacks, path, parallelism)
    begun = scored.select(F.col("month").alias("begun")).distinct()
    # A transaction counts in the training set of every later month, a fraud from the month after its report on.
    by_month = rows.groupBy("month", F.trunc("known_ts", "month").alias("reported")).agg(F.count(F.lit(1)).alias("n"))
    before = F.col("month") < F.col("begun")
    trained = begun.join(by_month, before).groupBy("begun").agg(
        F.sum("n").alias("train_rows"), F.coalesce(F.sum(F.when(F.col("reported") < F.col("begun"), F.col("n"))), F.lit(0)).alias("train_frauds")
    )
    tested = scored.groupBy("month").agg(F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col("label") == 1).alias("test_frauds"))
    return tested.join(scoring.ranking_quality(scored, "month"), "month").join(trained, F.col("month") == F.col("begun")).select(
        "month", "train_rows", "train_frauds", "test_rows", "test_frauds", "auc"
    )


def monthly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain the fraud model each month on the labels known by then and test it on that month."""
    return backtest(txns(spark, folder), read_table(spark, folder, "chargebacks"), work_path(spark, "backtest"))


ALERTS_PER_MILLE = (1, 5, 10, 50)


def budgets_by_month(current: DataFrame, chargebacks: DataFrame, path: str, per_mille=ALERTS_PER_MILLE) -> DataFrame:
    """What reviewing only the top-scored share of each month's transactions would have caught.

    Months whose model had seen no fraud yet are left out. ``path`` gets the models and scores of :func:`score_months`."""
    rows, scored = score_months(current, chargebacks, path)
    # A model knows a fraud if both the transaction and its report precede the month.
    first = rows.where("known_ts IS NOT NULL AND txn_ts IS NOT NULL").agg(F.min(F.greatest("known_ts", "txn_ts"))).first()[0]
    return scoring.alert_budgets(scored.where(F.col("month") > F.lit(first).cast("timestamp_ntz")), "month", "money", per_mille)


def alert_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud caught each month if only 1, 5, 10 or 50 in 1000 transactions can be reviewed."""
    found = budgets_by_month(txns(spark, folder), read_table(spark, folder, "chargebacks"), work_path(spark, "alert-budget"))
    return found.withColumn("caught_amount", F.col("caught_amount").cast("decimal(28,2)"))


def with_fraud_features(rows: DataFrame) -> DataFrame:
    """Transactions with the model's features as doubles, in place of columns of the same name."""
    return rows.select("txn_id", "txn_ts", "ingest_ts", *numeric_features(FRAUD_FEATURES))


def save_fraud_model(current: DataFrame, until: str, path: str) -> None:
    """Fit the linear fraud model to the transactions before ``until`` and save it to the new folder ``path``."""
    train = current.where(F.col("txn_ts") < F.lit(until).cast("timestamp_ntz"))
    rows = materialize(train.select(F.col("is_fraud").cast("int").alias("label"), *numeric_features(FRAUD_FEATURES)))
    scoring.fit_ridge(rows, list(FRAUD_FEATURES), {}).save(current.sparkSession, path)
