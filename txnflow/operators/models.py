"""Fitting, scoring and selecting fraud models with MLlib estimators.

Each run fits its own preprocessing (median imputation, robust scaling, degree-2 terms) on the
fold's training rows, then the estimator, and scores the test rows. Runs never share fitted
state. The model's predicted value is the score (for a classifier, its predicted label), and a
row is flagged when the score reaches the threshold.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.functions.scalars import ratio_or_zero, threshold_labels
from txnflow.operators.features import (
    PREPROCESS_PARAMS,
    MedianImputerModel,
    NumericPreprocessModel,
    RobustScalerModel,
    fit_numeric_preprocess,
)


def least_squares(params: dict) -> LinearRegression:
    """Least squares (ridge when ``reg_param`` > 0) on already scaled terms."""
    return LinearRegression(
        featuresCol="features", labelCol="label", predictionCol="score",
        fitIntercept=bool(params.get("fit_intercept", True)), regParam=float(params.get("reg_param", 0.0)),
        elasticNetParam=0.0, standardization=False, solver="normal",
    )


def logistic(params: dict) -> LogisticRegression:
    """Binary logistic regression; its score is the predicted label."""
    return LogisticRegression(
        featuresCol="features", labelCol="label", predictionCol="score",
        fitIntercept=bool(params.get("fit_intercept", True)), regParam=float(params.get("reg_param", 0.0)),
        elasticNetParam=0.0, standardization=False, maxIter=100,
    )


ESTIMATORS: dict[str, Callable[[dict], object]] = {"least_squares": least_squares, "logistic": logistic}
FITTED = {"least_squares": LinearRegressionModel, "logistic": LogisticRegressionModel}

# Parameter grids searched by default, in grid order (first parameter varies slowest).
DEFAULT_GRIDS: dict[str, dict[str, list]] = {
    "least_squares": {"fit_intercept": [True, False], "reg_param": [0.0, 0.1]},
    "logistic": {"reg_param": [0.0, 0.01]},
}


def param_combinations(grid: dict[str, list]) -> list[dict]:
    """Every combination in grid order; an empty grid is one run with defaults."""
    if not grid:
        return [{}]
    keys = list(grid)
    return [dict(zip(keys, values)) for values in itertools.product(*[grid[k] for k in keys])]


def params_json(params: dict) -> str:
    return json.dumps(params, sort_keys=True)


@dataclass
class FittedRun:
    preprocess: NumericPreprocessModel
    model: object
    terms: list[str]

    def save(self, spark: SparkSession, path: str) -> None:
        """Keep the preprocessing and the model in the new folder ``path``, ready to score new rows."""
        spark.createDataFrame([(json.dumps([asdict(self.preprocess), self.terms]),)], "run string").write.parquet(f"{path}/preprocess")
        self.model.save(f"{path}/model")


def load_run(spark: SparkSession, path: str, model: str) -> FittedRun:
    """A saved run of the model named ``model``."""
    prep, terms = json.loads(spark.read.parquet(f"{path}/preprocess").first()["run"])
    scaler = RobustScalerModel(**prep["scaler"]) if prep["scaler"] else None
    prep |= {"cols": tuple(prep["cols"]), "names": tuple(prep["names"]), "imputer": MedianImputerModel(**prep["imputer"]), "scaler": scaler}
    return FittedRun(NumericPreprocessModel(**prep), FITTED[model].load(f"{path}/model"), terms)


def fit_run(
    train: DataFrame, features: Sequence[str], names: Sequence[str], model: str, params: dict, label: str = "label"
) -> FittedRun:
    """Fit preprocessing and the estimator on training rows. ``degree`` and ``scale`` in
    ``params`` set the preprocessing; the other parameters go to the estimator."""
    prep_params = {k: params[k] for k in PREPROCESS_PARAMS if k in params}
    prep = fit_numeric_preprocess(train, features, names, **prep_params)
    terms = prep.term_names()
    if params.get("fit_intercept", True):
        terms = [t for t in terms if t != "t_1"]  # the intercept plays the constant's role
    assembled = VectorAssembler(inputCols=terms, outputCol="features").transform(
        prep.transform(train, keep=[F.col(label).cast("double").alias("label")])
    ).select("features", "label")
    # Not cached here: least squares takes one pass, and logistic regression keeps blocks of its own.
    return FittedRun(prep, ESTIMATORS[model](params).fit(assembled), terms)


def score_rows(
    run: FittedRun, rows: DataFrame, keep: Sequence[str], threshold: float, score: str = "prediction"
) -> DataFrame:
    """Scores and 0/1 predictions for ``rows``, keeping ``keep`` columns.

    ``score='prediction'`` uses the model's predicted value (a classifier's label);
    ``score='probability'`` uses a classifier's class-1 probability, which gives the threshold a
    meaning for classifiers."""
    feats = VectorAssembler(inputCols=run.terms, outputCol="features").transform(
        run.preprocess.transform(rows, keep=list(keep))
    )
    scored = run.model.transform(feats)
    if score == "probability":
        value = vector_to_array(F.col("probability"))[1]
    elif score == "prediction":
        value = F.col("score")
    else:
        raise ValueError("score must be 'prediction' or 'probability'")
    return scored.select(*keep, value.cast("double").alias("score"), threshold_labels(value, threshold).alias("predicted"))


def confusion(scored: DataFrame, predicted: str = "predicted", actual: str = "label") -> DataFrame:
    """One row: tp, fp, fn, precision and F1 for class 1 (0 on a zero denominator)."""
    p, a = F.col(predicted) == 1, F.col(actual) == 1
    counts = scored.agg(
        F.count_if(p & a).alias("tp"), F.count_if(p & ~a).alias("fp"), F.count_if(~p & a).alias("fn")
    )
    return counts.select(
        "tp", "fp", "fn",
        ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio_or_zero(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"),
    )


def cross_validate(
    fold_sets: Callable[[int], tuple[DataFrame, DataFrame]],
    folds: Sequence[int],
    features: Sequence[str],
    names: Sequence[str],
    model: str,
    params: dict,
    threshold: float,
) -> list[tuple[int, float, float]]:
    """Per-fold (fold, precision, f1): a fresh fit on each fold's train rows, scored on its test rows."""
    out = []
    for f in folds:
        train, test = fold_sets(f)
        run = fit_run(train, features, names, model, params)
        m = confusion(score_rows(run, test, ["label"], threshold)).first()
        out.append((f, float(m["precision"]), float(m["f1"])))
    return out


def best_by(results: Sequence[dict], metric: str) -> dict:
    """The first result with the greatest ``metric`` (grid order breaks ties)."""
    best = None
    for r in results:
        if best is None or r[metric] > best[metric]:
            best = r
    return best
