"""Landed CSV and JSON-lines files with whatever columns they bring.

Every file is a table of its own: its columns are the header's or all keys of its objects, and each gets the
narrowest type that holds its values. Lines are parsed where they lie; columns and types then come from one
aggregate over (file, column), and one write puts all files into folders of their own. So neither the number
of files nor the length of one is held in a task or by the driver.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.sources.feeds import BLANK, is_csv, is_jsonl
from txnflow.sources.records import CSV_NULL_TOKENS, NumberText, csv_fields, json_object

CELLS = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in ("name", "kind", "text")]))
_WHOLE = r"^[+-]?\d+$"
_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _kind_and_text(value, line: str, name: str) -> tuple[str, str]:
    if isinstance(value, bool):
        return "boolean", str(value).lower()
    if isinstance(value, (int, NumberText)):
        return "number", str(value)
    # The first parse keeps numbers as text, which nested values must not show.
    return "text", value if isinstance(value, str) else json.dumps(json.loads(line)[name], ensure_ascii=False)


@F.pandas_udf(CELLS)
def json_cells(lines: pd.Series) -> pd.Series:
    """The filled fields of each line's object as text with their kind; null where a line is not one object."""
    found = []
    for line in lines:
        record = json_object(line)
        if record is None:
            found.append(None)
            continue
        filled = ((name, *_kind_and_text(v, line, name)) if v is not None else (name, None, None) for name, v in record.items())
        found.append([{"name": name, "kind": kind, "text": text} for name, kind, text in filled])
    return pd.Series(found, dtype="object")


@F.pandas_udf(T.ArrayType(T.StringType()))
def distinct_names(headers: pd.Series) -> pd.Series:
    """Header names with repeats of x renamed to x.1, x.2 and so on, past names that are taken."""
    found = []
    for header in headers:
        names, taken = [], set(header)
        for name in header:
            new, i = name, 0
            while new in names or i and new in taken:
                i += 1
                new = f"{name}.{i}"
            names.append(new)
        found.append(names)
    return pd.Series(found, dtype="object")


def _csv_cells(names: Column, fields: Column) -> Column:
    """The header's columns with this line's fields; missing last fields and missing-value tokens are null."""

    def cell(name: Column, i: Column) -> Column:
        text = F.get(fields, i)
        text = F.when(~text.isin(*CSV_NULL_TOKENS), text)
        kind = F.when(F.lower(text).isin("true", "false"), "boolean").when(text.rlike(_NUMBER), "number")
        return F.struct(name.alias("name"), F.when(text.isNotNull(), F.coalesce(kind, F.lit("text"))).alias("kind"), text.alias("text"))

    return F.transform(names, cell)


def parse_files(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, header, cells`` for every line that is not blank; ``cells`` is null for a bad line.

    A line is bad if it is no JSON object, or has more fields than its CSV file's header. ``header`` marks the
    first line of a CSV file, whose cells name its columns.
    """
    filled = lines.where(~F.col("line").rlike(BLANK))
    objects = filled.where(is_jsonl()).select("file_name", "line_no", F.lit(False).alias("header"), json_cells("line").alias("cells"))
    fields = filled.where(is_csv()).select("file_name", "line_no", csv_fields("line").alias("fields"))
    firsts = fields.groupBy("file_name").agg(F.min_by("fields", "line_no").alias("names"), F.min("line_no").alias("first"))
    joined = fields.join(firsts.withColumn("names", distinct_names("names")), "file_name")
    header = F.col("line_no") == F.col("first")
    cells = F.when(F.size("fields") <= F.size("names"), _csv_cells(F.col("names"), F.when(~header, F.col("fields"))))
    return objects.unionByName(joined.select("file_name", "line_no", header.alias("header"), cells.alias("cells")))


def failed_files(parsed: DataFrame) -> DataFrame:
    """``file_name, first_bad_line`` of the files that hold a bad line."""
    return parsed.where("cells IS NULL").groupBy("file_name").agg(F.min("line_no").alias("first_bad_line"))


def file_columns(parsed: DataFrame) -> DataFrame:
    """``file_name, column_name, column_type, records, filled`` for every column of every file.

    boolean if all values are true or false, bigint if all are whole 64-bit numbers, double if all are numbers,
    else (also without any value) string.
    """
    records = parsed.groupBy("file_name").agg(F.count_if(~F.col("header")).alias("records"))
    cells = parsed.select("file_name", F.explode("cells").alias("cell")).select("file_name", "cell.*")
    whole = (F.col("kind") == "number") & F.col("text").rlike(_WHOLE) & F.col("text").try_cast("bigint").isNotNull()
    found = cells.groupBy("file_name", F.col("name").alias("column_name")).agg(
        F.count("kind").alias("filled"),
        *[F.count_if(is_one).alias(name) for name, is_one in (("booleans", F.col("kind") == "boolean"), ("wholes", whole), ("numbers", F.col("kind") == "number"))],
    )
    all_are = lambda name: (F.col("filled") > 0) & (F.col(name) == F.col("filled"))
    kind = F.when(all_are("booleans"), "boolean").when(all_are("wholes"), "bigint").when(all_are("numbers"), "double").otherwise("string")
    return found.join(records, "file_name").select("file_name", "column_name", kind.alias("column_type"), "records", "filled")


def write_files(parsed: DataFrame, columns: DataFrame, path: str) -> None:
    """Write each file's records to a folder of its own below ``path``, in one job.

    The tables are JSON lines, because a folder may then hold any columns. Values are stored in their
    column's type: "007" in a bigint column is 7 and stays "007" in a string column.
    """
    types = columns.groupBy("file_name").agg(F.map_from_entries(F.collect_list(F.struct("column_name", "column_type"))).alias("types"))
    quoted = lambda text: F.regexp_extract(F.to_json(F.struct(text.alias("v"))), r'(?s)^\{"v":(.*)\}$', 1)

    def field(cell: Column) -> Column:
        kind, text = F.col("types")[cell["name"]], cell["text"]
        value = F.when(kind == "string", quoted(text)).when(kind == "boolean", F.lower(text)).otherwise(
            F.when(kind == "bigint", text.try_cast("bigint").cast("string")).otherwise(text.try_cast("double").cast("string"))
        )
        return F.concat(quoted(cell["name"]), F.lit(":"), value)

    filled = F.filter("cells", lambda cell: cell["kind"].isNotNull())
    record = F.concat(F.lit("{"), F.array_join(F.transform(filled, field), ","), F.lit("}"))
    rows = parsed.where(~F.col("header")).join(types, "file_name").select("file_name", record.alias("value"))
    rows.write.partitionBy("file_name").text(path)


def read_file(spark: SparkSession, path: str, columns: DataFrame, file_name: str) -> DataFrame:
    """One file's table as :func:`write_files` stored it, with its own columns and types.

    Where names differ only in case, the session needs ``spark.sql.caseSensitive``.
    """
    own = columns.where(F.col("file_name") == file_name).orderBy("column_name").select("column_name", "column_type").collect()
    schema = ", ".join(f"`{name.replace('`', '``')}` {kind}" for name, kind in own)
    lines = spark.read.schema("value string, file_name string").text(path).where(F.col("file_name") == file_name)
    return lines.select(F.from_json("value", schema).alias("record")).select("record.*")
