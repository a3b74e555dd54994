"""Model input preparation: one-hot levels, median imputation, robust scaling, degree-2 terms.

Statistics are learned by ``fit_*`` on training rows and applied by the returned model's
``transform`` to any rows, so test rows never inform them. Medians and quartiles are exact and
linearly interpolated (position ``p·(n-1)`` of the sorted values); MLlib's ``Imputer`` and
``RobustScaler`` use approximate, non-interpolated quantiles and are not used for that reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.operators.quantiles import ColumnOrder, column_quantiles, fill_order

QUARTILES = (0.25, 0.5, 0.75)


# ---------------------------------------------------------------- one-hot levels

SALTS = 16


def _unpivot_text(df: DataFrame, id_col: str, cols: Sequence[str]) -> DataFrame:
    return df.select(
        id_col,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in cols])
        ).alias("_kv"),
    ).select(id_col, "_kv.column_name", "_kv.level")


@dataclass
class OneHotModel:
    """Sorted levels per column: (column_name, level, level_index, n_levels); null is a level
    of its own and sorts last; text sorts by UTF-8 bytes."""

    levels: DataFrame

    def positions(
        self, df: DataFrame, id_col: str, cols: Sequence[str], handle_unknown: str = "ignore"
    ) -> DataFrame:
        """One row per (id, column): the row's level, its index (null when unseen) and the
        column's number of fitted levels; the indicator vector is 1 at the index, else 0.
        ``handle_unknown='error'`` makes the job fail on a value never seen when fitting."""
        if handle_unknown not in ("ignore", "error"):
            raise ValueError("handle_unknown must be 'ignore' or 'error'")
        # A level may be the value of most rows, so each is laid out SALTS times and its rows are dealt to the copies.
        long = _unpivot_text(df, id_col, cols).withColumn("_salt", F.pmod(F.hash(id_col), F.lit(SALTS)))
        lv = self.levels.select(
            F.col("column_name").alias("_c"), F.col("level").alias("_l"), "level_index",
            F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_s"),
        )
        counts = self.levels.select(F.col("column_name").alias("_cn"), "n_levels").distinct()
        cond = (long["column_name"] == lv["_c"]) & long["level"].eqNullSafe(lv["_l"]) & (long["_salt"] == lv["_s"])
        # One row for each column.
        out = long.join(lv, cond, "left").join(F.broadcast(counts), long["column_name"] == counts["_cn"], "left")
        index = F.col("level_index").cast("int")
        if handle_unknown == "error":
            unseen = F.concat(F.lit("unseen level in "), F.col("column_name"), F.lit(": "),
                              F.coalesce(F.col("level"), F.lit("null")))
            index = F.when(index.isNull(), F.raise_error(unseen).cast("int")).otherwise(index)
        return out.select(
            id_col, "column_name", "level", index.alias("level_index"),
            F.coalesce(F.col("n_levels"), F.lit(0)).cast("int").alias("n_levels"),
        )

    def indicators(self, df: DataFrame, cols: Sequence[str], prefix_sep: str = "_") -> DataFrame:
        """Replace ``cols`` by 0/1 columns ``{column}_{level}`` (``{column}_null`` for null);
        the levels are read once (their number is the vocabulary size, not the row count)."""
        levels = self.levels.orderBy("column_name", "level_index").collect()
        exprs = {}
        for r in levels:
            name = f"{r['column_name']}{prefix_sep}{'null' if r['level'] is None else r['level']}"
            exprs[name] = F.col(r["column_name"]).cast("string").eqNullSafe(F.lit(r["level"])).cast("double")
        return df.withColumns(exprs).drop(*cols)


def fit_one_hot(df: DataFrame, cols: Sequence[str]) -> OneHotModel:
    """Learn the sorted levels of ``cols`` (distinct values, null included, none dropped)."""
    long = _unpivot_text(df.withColumn("_id", F.lit(0)), "_id", cols)
    distinct = long.select("column_name", "level").distinct()
    w = Window.partitionBy("column_name").orderBy(F.col("level").asc_nulls_last())
    levels = distinct.select(
        "column_name", "level",
        (F.row_number().over(w) - 1).cast("int").alias("level_index"),
        F.count(F.lit(1)).over(Window.partitionBy("column_name")).cast("int").alias("n_levels"),
    )
    return OneHotModel(levels)


# ---------------------------------------------------------------- imputation and scaling


@dataclass(frozen=True)
class MedianImputerModel:
    medians: dict[str, float | None]

    def transform(self, df: DataFrame) -> DataFrame:
        """Fill nulls with the fitted medians (as doubles); columns with no fitted median
        (no values at all) are dropped."""
        empty = [c for c, m in self.medians.items() if m is None]
        filled = {
            c: F.coalesce(F.col(c).cast("double"), F.lit(m)) for c, m in self.medians.items() if m is not None
        }
        return df.withColumns(filled).drop(*empty)


def fit_median_imputer(df: DataFrame, cols: Sequence[str], order: ColumnOrder | None = None) -> MedianImputerModel:
    """``order`` may hold what :func:`fill_order` has found in ``df`` already."""
    q = order.quantiles(cols, [0.5]) if order else column_quantiles(df, cols, [0.5])
    return MedianImputerModel({c: q[c][0] for c in cols})


@dataclass(frozen=True)
class RobustScalerModel:
    centers: dict[str, float]
    ranges: dict[str, float]

    def transform(self, df: DataFrame) -> DataFrame:
        """``(x - median) / (q75 - q25)``; a zero range divides by 1."""
        return df.withColumns({
            c: (F.col(c).cast("double") - F.lit(self.centers[c])) / F.lit(self.ranges[c] or 1.0)
            for c in self.centers
        })


def fit_robust_scaler(df: DataFrame, cols: Sequence[str], order: ColumnOrder | None = None) -> RobustScalerModel:
    """``order`` may hold what :func:`fill_order` found in the rows before their nulls were filled with medians."""
    q = order.filled_quantiles(cols, QUARTILES) if order else column_quantiles(df, cols, QUARTILES)
    centers, ranges = {}, {}
    for c in cols:
        q25, q50, q75 = q[c]
        centers[c] = q50 if q50 is not None else 0.0
        ranges[c] = (q75 - q25) if q25 is not None and q75 is not None else 1.0
    return RobustScalerModel(centers, ranges)


# ---------------------------------------------------------------- polynomial terms


def quadratic_terms(
    cols: Sequence[str], names: Sequence[str] | None = None, prefix: str = "t_", sep: str = "_"
) -> dict[str, Column]:
    """Degree-2 expansion with a constant: ``1``, each column, then ``xi*xj`` for ``i <= j`` in
    column order: (d+1)(d+2)/2 terms. A term with a null factor is null."""
    names = list(names or cols)
    terms: dict[str, Column] = {f"{prefix}1": F.lit(1.0)}
    for c, n in zip(cols, names):
        terms[f"{prefix}{n}"] = F.col(c).cast("double")
    for i, (ci, ni) in enumerate(zip(cols, names)):
        for cj, nj in list(zip(cols, names))[i:]:
            terms[f"{prefix}{ni}{sep}{nj}"] = F.col(ci).cast("double") * F.col(cj).cast("double")
    return terms


def linear_terms(cols: Sequence[str], names: Sequence[str] | None = None, prefix: str = "t_") -> dict[str, Column]:
    """Degree-1 expansion with a constant: ``1`` and each column."""
    names = list(names or cols)
    return {f"{prefix}1": F.lit(1.0), **{f"{prefix}{n}": F.col(c).cast("double") for c, n in zip(cols, names)}}


@dataclass(frozen=True)
class NumericPreprocessModel:
    """Impute -> scale (optional) -> polynomial terms of degree 1 or 2, fitted on training rows."""

    cols: tuple[str, ...]
    names: tuple[str, ...]
    imputer: MedianImputerModel
    scaler: RobustScalerModel | None
    degree: int = 2

    def _terms(self, cols, names):
        return quadratic_terms(cols, names) if self.degree == 2 else linear_terms(cols, names)

    def transform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        filled = self.imputer.transform(df)
        scaled = self.scaler.transform(filled) if self.scaler is not None else filled
        kept = [c for c in self.cols if c in scaled.columns]
        names = [n for c, n in zip(self.cols, self.names) if c in kept]
        terms = self._terms(kept, names)
        return scaled.select(*keep, *[e.alias(n) for n, e in terms.items()])

    def term_names(self) -> list[str]:
        kept = [n for c, n in zip(self.cols, self.names) if self.imputer.medians.get(c) is not None]
        return list(self._terms(kept, kept).keys())


# Grid parameters that address the preprocessing rather than the estimator.
PREPROCESS_PARAMS = ("degree", "scale")


def fit_numeric_preprocess(
    train: DataFrame, cols: Sequence[str], names: Sequence[str] | None = None, degree: int = 2, scale: bool = True
) -> NumericPreprocessModel:
    if degree not in (1, 2):
        raise ValueError("degree must be 1 or 2")
    # Filling nulls with the median moves the other values by a known number of places, so both steps learn from one order.
    order = fill_order(train, cols, QUARTILES) if scale else None
    imputer = fit_median_imputer(train, cols, order)
    kept = [c for c in cols if imputer.medians[c] is not None]
    scaler = fit_robust_scaler(imputer.transform(train.select(*cols)), kept, order) if scale else None
    return NumericPreprocessModel(tuple(cols), tuple(names or cols), imputer, scaler, degree)
