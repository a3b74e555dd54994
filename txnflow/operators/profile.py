"""Column classification and per-column profiles of a table."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.operators.quantiles import exact_quantiles_long

QUARTILES = (0.25, 0.5, 0.75)


def type_class(dt: T.DataType) -> str:
    """'categorical' for text and booleans, 'numeric' for numbers, 'other' otherwise."""
    if isinstance(dt, (T.StringType, T.BooleanType)):
        return "categorical"
    if isinstance(dt, T.NumericType):
        return "numeric"
    return "other"


def columns_of_class(df: DataFrame, cls: str) -> list[str]:
    return [f.name for f in df.schema.fields if type_class(f.dataType) == cls]


def select_by_type(df: DataFrame, cls: str) -> DataFrame:
    """Keep only the columns of one class ('categorical' or 'numeric')."""
    return df.select(*columns_of_class(df, cls))


def column_classes(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, Spark type name and class."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), type_class(f.dataType))
        for i, f in enumerate(df.schema.fields)
    ]
    schema = "position int, column_name string, spark_type string, type_class string"
    return df.sparkSession.createDataFrame(rows, schema)


def _unpivot(df: DataFrame, cols: list[str], cast: str) -> DataFrame:
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(cast).alias("value")) for c in cols])
        ).alias("_kv")
    ).select("_kv.column_name", "_kv.value")


def profile_categorical(df: DataFrame) -> DataFrame:
    """Per text or boolean column: non-null ``count``, distinct non-null ``unique``, most frequent
    value ``top`` (ties to the smallest in byte order) with its ``freq``, and ``null_or_empty``.

    The columns are unpivoted and reduced to (column, value) counts with map-side aggregation, so
    each later step sees one row per distinct value.
    """
    cols = columns_of_class(df, "categorical")
    counts = _unpivot(df, cols, "string").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    filled = F.col("value").isNotNull()
    res = counts.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).cast("bigint").alias("count"),
        F.count("value").cast("bigint").alias("unique"),
        F.min_by(
            F.when(filled, F.col("value")),
            F.when(filled, F.struct((-F.col("n")).alias("nn"), F.col("value").alias("v"))),
        ).alias("top"),
        F.coalesce(
            F.sum(F.when(F.col("value").isNull() | (F.col("value") == ""), F.col("n"))), F.lit(0)
        ).cast("bigint").alias("null_or_empty"),
        F.max(F.when(filled, F.col("n"))).alias("_topn"),
    )
    return res.select(
        "column_name", "count", "unique", "top",
        F.coalesce(F.col("_topn"), F.lit(0)).cast("bigint").alias("freq"), "null_or_empty",
    )


def _exact(dt: T.DataType) -> bool:
    return isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType))


def _square_parts(name: str) -> list:
    """Sums whose combination is the exact sum of squares of a long column. Each value is split into
    its upper and lower 32 bits, so that no product or sum outgrows a decimal."""
    high, low = F.shiftright(name, 32), F.col(name).bitwiseAND(F.lit(0xFFFFFFFF))
    whole = T.DecimalType(38, 0)
    low_square = low.cast("decimal(10,0)") * low.cast("decimal(10,0)")
    return [
        F.sum((high * high).cast(whole)).alias(f"{name}__hh"),
        F.sum((high * low).cast(whole)).alias(f"{name}__hl"),
        F.sum(low_square.cast(whole)).alias(f"{name}__ll"),
    ]


def profile_numeric(df: DataFrame, quantiles: str = "exact") -> DataFrame:
    """Per numeric column: count, mean, sample std, min, interpolated quartiles, max, nunique,
    null_count; all statistics as doubles.

    One aggregate pass gives every column's statistics. For integer and decimal columns the
    count, sum and sum of squares are summed exactly as decimals and mean and std are finished
    from those three numbers with exact rational arithmetic, so large ids with a small spread
    lose no precision; double columns use ``avg`` and ``stddev_samp``.
    ``quantiles='exact'`` uses the distributed exact form; ``'approx'`` uses
    ``percentile_approx`` (rank error at most 1/1000 of the count) and leaves nunique out.
    """
    fields = {f.name: f.dataType for f in df.schema.fields if type_class(f.dataType) == "numeric"}
    cols = list(fields)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(c).alias(f"{c}__count"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
        ]
        if _exact(fields[c]):
            scale = fields[c].scale if isinstance(fields[c], T.DecimalType) else 0
            v = F.col(c).cast(T.DecimalType(38, scale))
            aggs.append(F.sum(v).alias(f"{c}__s1"))
            if isinstance(fields[c], T.LongType):
                aggs += _square_parts(c)
            else:
                aggs.append(F.sum((v * v).cast(T.DecimalType(38, 2 * scale))).alias(f"{c}__s2"))
        else:
            aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__std")]
        if quantiles == "approx":
            aggs.append(F.percentile_approx(x, list(QUARTILES), 1000).alias(f"{c}__q"))
    row = df.agg(*aggs).first()
    out = []
    for c in cols:
        n = int(row[f"{c}__count"])
        if _exact(fields[c]):
            s1 = row[f"{c}__s1"]
            if isinstance(fields[c], T.LongType):
                high, mixed, low = (int(row[f"{c}__{part}"] or 0) for part in ("hh", "hl", "ll"))
                s2 = (high << 64) + (mixed << 33) + low
            else:
                s2 = row[f"{c}__s2"]
            mean = float(Fraction(s1) / n) if n else None
            var = (Fraction(s2) - Fraction(s1) ** 2 / n) / (n - 1) if n >= 2 else None
            std = math.sqrt(var) if var is not None else None
        else:
            mean, std = row[f"{c}__mean"], row[f"{c}__std"]
        q = row[f"{c}__q"] if quantiles == "approx" else None
        out.append((c, n, mean, std, row[f"{c}__min"], *(list(q) if q else [None] * 3), row[f"{c}__max"],
                    int(row[f"{c}__nulls"])))
    schema = ("column_name string, count bigint, mean double, std double, min double, q25 double, "
              "q50 double, q75 double, max double, null_count bigint")
    stats = df.sparkSession.createDataFrame(out, schema)
    if quantiles == "approx":
        return stats
    qs = exact_quantiles_long(_unpivot(df, cols, "double"), "column_name", "value", QUARTILES)
    # Above 2^53 different whole numbers can share a double, so those columns are counted as they are.
    wide = [r[0] for r in out if _exact(fields[r[0]]) and r[1] and max(abs(r[4]), abs(r[8])) >= 2**53]
    if wide:
        counted = df.agg(*[F.count_distinct(c).alias(c) for c in wide]).first()
        own = F.create_map(*[F.lit(x) for c in wide for x in (c, counted[c])])
        qs = qs.withColumn("nunique", F.coalesce(F.try_element_at(own, F.col("column_name")), F.col("nunique")))
    joined = stats.drop("q25", "q50", "q75").join(qs, "column_name", "left")
    return joined.select(
        "column_name", "count", "mean", "std", "min",
        F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max",
        F.coalesce("nunique", F.lit(0)).cast("bigint").alias("nunique"), "null_count",
    )


def preview(df: DataFrame, seed: int, n: int = 10, head_order: list[str] | None = None) -> DataFrame:
    """``n`` rows drawn uniformly without replacement (part 'sample') followed by the first ``n``
    rows in ``head_order`` (part 'head').

    Every row draws a number and the ``n`` lowest win. The numbers follow from the seed and the rows' content,
    so files, splits and cores do not change the draw. Of ``c`` equal rows only the lowest numbers matter; these
    are drawn one after another (each raises the last by the least of those left), at most ``n`` for any ``c``.
    """
    cols = df.columns
    content = F.struct(F.xxhash64(*cols), F.xxhash64(F.lit(seed), *cols))
    uniform = lambda i: (F.pmod(F.xxhash64(F.lit(seed), "_row", i), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    draws = F.aggregate(
        F.sequence(F.lit(1), F.least(F.col("count"), F.lit(n)).cast("int")),
        F.array(F.lit(1.0)),
        lambda drawn, i: F.array_append(drawn, F.element_at(drawn, -1) * F.pow(uniform(i), 1 / (F.col("count") - i + 1))),
    )
    # What is left above each draw falls, so the lowest draws have the most left.
    won = df.groupBy(content.alias("_row")).count().select("_row", F.explode(F.slice(draws, 2, n)).alias("_left"))
    won = won.orderBy(F.desc("_left"), "_row").limit(n).groupBy("_row").agg(F.count(F.lit(1)).alias("_times"))
    picked = df.withColumn("_row", content).join(F.broadcast(won), "_row").dropDuplicates(["_row"])
    sample = picked.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int")))).select(*cols)
    head = df.orderBy(*[F.col(c).asc_nulls_last() for c in (head_order or cols)]).limit(n)
    return sample.select(F.lit("sample").alias("part"), *cols).unionByName(
        head.select(F.lit("head").alias("part"), *cols)
    )
