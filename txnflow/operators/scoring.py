"""Fraud models as saved chains of preprocessing and model, and the search over models a caller supplies.

A model is whatever has ``transform``: rows in, the same rows with a ``score`` out. :func:`fit_ridge` learns
a linear model on imputed and scaled terms; its chain is plain Spark expressions, so it scores tables and
streams alike and is kept as one small row. :func:`fit_segment_rates` learns smoothed fraud rates of groups.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Protocol

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.functions.scalars import threshold_labels
from txnflow.operators.cumulative import with_running_totals
from txnflow.operators.features import MedianImputerModel, NumericPreprocessModel, RobustScalerModel, fit_numeric_preprocess
from txnflow.operators.models import confusion, least_squares, param_combinations, params_json
from txnflow.session import materialize

RIDGE_PENALTY = 0.001
# Scores closer than this are ties: rounding alone may tell them apart.
TIE = 1e-9


class Model(Protocol):
    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with a column ``score``."""


# Learns a model from rows with the feature columns and a 0/1 ``label``.
Fit = Callable[[DataFrame, Sequence[str], dict], Model]


@dataclass(frozen=True)
class Candidate:
    """A model to search: its features, parameter grid and how it is fitted."""

    name: str
    features: Sequence[str]
    grid: dict[str, list]
    fit: Fit


@dataclass(frozen=True)
class LinearChain:
    """Median imputation, robust scaling, polynomial terms and a linear model over them."""

    features: tuple[str, ...]
    medians: dict[str, float | None]
    centers: dict[str, float]
    ranges: dict[str, float]
    degree: int
    coefficients: dict[str, float]
    intercept: float

    def transform(self, rows: DataFrame) -> DataFrame:
        scaler = RobustScalerModel(self.centers, self.ranges)
        chain = NumericPreprocessModel(self.features, self.features, MedianImputerModel(self.medians), scaler, self.degree)
        # The input row is kept as it came; its features are prepared beside it.
        given = rows.select(F.struct("*").alias("_row"), *[F.col(f).cast("double").alias(f) for f in self.features])
        terms = chain.transform(given, keep=["_row"])
        score = reduce(lambda total, term: total + F.lit(term[1]) * F.col(f"`{term[0]}`"), self.coefficients.items(), F.lit(self.intercept))
        return terms.select("_row", score.alias("score")).select("_row.*", "score")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the chain as one row to the new folder ``path``."""
        spark.createDataFrame([(json.dumps(asdict(self)),)], "chain string").coalesce(1).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> LinearChain:
        fields = json.loads(spark.read.parquet(path).first()["chain"])
        return LinearChain(**fields | {"features": tuple(fields["features"])})


def fit_ridge(train: DataFrame, features: Sequence[str], params: dict) -> LinearChain:
    """Minimise the mean squared error plus ``penalty`` times the squared coefficients, the intercept excepted.

    ``degree`` 2 (the default) takes all products of two features, 1 only the features. Without any training
    row, or if a feature never has a value, what cannot be learned is left out and the score is the intercept."""
    degree = params.get("degree", 2)
    prep = fit_numeric_preprocess(train, features, degree=degree)
    terms = [t for t in prep.term_names() if t != "t_1"]
    rows = prep.transform(train, keep=[F.col("label").cast("double").alias("label")])
    coefficients, intercept = {}, 0.0
    spread = rows.agg(F.stddev_pop("label")).first()[0]
    if terms and spread is not None:
        vectors = VectorAssembler(inputCols=terms, outputCol="features").transform(rows).select("features", "label")
        # MLlib scales the label to unit deviation and divides the penalty by that deviation once.
        fitted = least_squares({"reg_param": params.get("penalty", RIDGE_PENALTY) * spread}).fit(vectors)
        coefficients, intercept = dict(zip(terms, map(float, fitted.coefficients))), float(fitted.intercept)
    return LinearChain(tuple(features), prep.imputer.medians, prep.scaler.centers, prep.scaler.ranges, degree, coefficients, intercept)


@dataclass(frozen=True)
class SegmentRates:
    """Smoothed fraud rates by equal feature values; ``overall`` for groups never seen."""

    features: tuple[str, ...]
    rates: DataFrame
    overall: float

    def transform(self, rows: DataFrame) -> DataFrame:
        renamed = self.rates.withColumnsRenamed({f: f"_of_{f}" for f in self.features})
        same = reduce(Column.__and__, [F.col(f).eqNullSafe(F.col(f"_of_{f}")) for f in self.features])
        joined = rows.join(renamed, same, "left").withColumn("score", F.coalesce("_rate", F.lit(self.overall)))
        return joined.select(*rows.columns, "score")


def fit_segment_rates(train: DataFrame, features: Sequence[str], params: dict) -> SegmentRates:
    """``(frauds + weight * p) / (rows + weight)`` of each group of equal features, ``p`` being the overall rate."""
    overall, weight = train.agg(F.avg(F.col("label").cast("double"))).first()[0] or 0.0, float(params.get("weight", 0))
    groups = train.groupBy(*features).agg(F.sum("label").alias("_frauds"), F.count(F.lit(1)).alias("_rows"))
    rate = (F.col("_frauds") + weight * overall) / (F.col("_rows") + weight)
    return SegmentRates(tuple(features), groups.select(*features, rate.alias("_rate")), overall)


def search(
    fold_sets: Callable[[int], tuple[DataFrame, DataFrame]],
    folds: int,
    candidates: Sequence[Candidate],
    threshold: float,
    parallelism: int = 4,
) -> list[tuple[str, str, float, float]]:
    """``(model, params, mean precision, mean F1)`` of every candidate and parameter combination.

    Each is fitted anew on every fold's training rows; the means over folds are unweighted. Up to
    ``parallelism`` fits run at once, each a distributed job."""
    runs = [(c, params) for c in candidates for params in param_combinations(c.grid)]

    def one(task: tuple[tuple[Candidate, dict], int]) -> tuple[float, float]:
        (candidate, params), fold = task
        train, test = fold_sets(fold)
        scored = candidate.fit(train, candidate.features, params).transform(test)
        found = confusion(scored.withColumn("predicted", threshold_labels(F.col("score"), threshold))).first()
        return float(found["precision"]), float(found["f1"])

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        found = list(pool.map(one, [(run, fold) for run in runs for fold in range(folds)]))
    means = [[sum(x) / folds for x in zip(*found[i * folds : (i + 1) * folds])] for i in range(len(runs))]
    return [(c.name, params_json(params), *mean) for (c, params), mean in zip(runs, means)]


def ranking_quality(scored: DataFrame, group: str, label: str = "label", score: str = "score", tie: float = TIE) -> DataFrame:
    """``group, auc``: the share of (fraud, other) pairs in which the fraud scores higher; ties count half.

    Null where a group lacks one of the two. A fraud beats all scores up to its own less ``tie`` wholly, and those
    below its own plus ``tie`` by half, so two running counts of the others decide all its pairs.
    """
    fraud = F.col(label) == 1
    point = lambda at, order, others, asked: F.struct(at.alias("at"), F.lit(order).alias("order"), others.alias("others"), asked.alias("asked"))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    # At equal places, "up to" asks after the others are counted and "below" before.
    asks = F.array(point(F.col(score) - tie, 2, none, one), point(F.col(score) + tie, 0, none, one))
    points = scored.select(group, F.explode(F.when(fraud, asks).otherwise(F.array(point(F.col(score), 1, one, none)))).alias("p"))
    places = points.groupBy(group, F.struct("p.at", "p.order").alias("place")).agg(F.sum("p.others").alias("others"), F.sum("p.asked").alias("asked"))
    counted = with_running_totals(places, group, "place", ["others"])
    won = F.sum(F.col("asked").cast("double") * F.col("others_upto")) / 2
    pairs = F.sum("asked").cast("double") / 2 * F.sum("others")
    return counted.groupBy(group).agg(F.try_divide(won, pairs).alias("auc"))


def alert_budgets(
    scored: DataFrame, group: str, amount: str, per_mille: Sequence[int], label: str = "label", score: str = "score", tie: float = TIE
) -> DataFrame:
    """``group, per_mille, threshold, alerts, caught, caught_share, caught_amount`` for every group and budget.

    A budget allows ``per_mille`` / 1000 of the group's rows, rounded up. Its threshold is the score of the last row
    allowed, highest first; rows that tie with it, up to ``tie``, are alerts too. ``caught_share`` is null for a
    group without fraud. Scores are counted once for each value, then only counts are compared. Groups are periods
    or the like: the table of groups and budgets is sent to every task.
    """
    fraud = F.col(label) == 1
    counts = {"rows": F.count(F.lit(1)), "frauds": F.count_if(fraud), "money": F.coalesce(F.sum(F.when(fraud, F.col(amount))), F.lit(0))}
    values = materialize(scored.groupBy(group, (-F.col(score)).alias("place")).agg(*[c.alias(name) for name, c in counts.items()]))
    totals = values.groupBy(group).agg(F.sum("rows").alias("all_rows"), F.sum("frauds").alias("all_frauds"))
    budgets = totals.withColumn("per_mille", F.explode(F.array(*[F.lit(b).cast("int") for b in per_mille])))
    allowed = F.ceil(F.col("all_rows") * F.col("per_mille") / 1000)
    ranked = with_running_totals(values, group, "place", ["rows"]).select(group, "place", "rows_upto")
    cuts = ranked.join(F.broadcast(budgets), group).where(F.col("rows_upto") >= allowed).groupBy(group, "per_mille", "all_frauds").agg(F.min("place").alias("cut"))
    alerts = values.join(F.broadcast(cuts), group).where(F.col("place") <= F.col("cut") + tie)
    return alerts.groupBy(group, "per_mille", (-F.col("cut")).alias("threshold"), "all_frauds").agg(
        F.sum("rows").alias("alerts"), F.sum("frauds").alias("caught"), F.sum("money").alias("caught_amount")
    ).select(group, "per_mille", "threshold", "alerts", "caught", F.try_divide("caught", "all_frauds").alias("caught_share"), "caught_amount")
