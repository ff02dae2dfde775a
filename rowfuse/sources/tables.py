"""Reading, ingesting and exporting tables.

* ``read_declared`` reads a Parquet table, checks it against a declared
  schema and fails on any mismatch of names or types.
* ``normalize_nan`` turns NaN into null in every floating column, the
  missing-value convention of all later steps.
* ``ingest`` writes the checked, normalised table as typed Parquet.
* ``write_csv`` / ``read_csv`` export and re-read a headed CSV folder so that
  strings, nulls, empty strings and doubles survive the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..core import qcol
from .schemas import DECLARED


class SchemaMismatch(ValueError):
    pass


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(actual: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless names, order and types agree (nullability aside)."""
    a, d = _shape(actual), _shape(declared)
    if a != d:
        extra = [x for x in a if x not in d]
        missing = [x for x in d if x not in a]
        raise SchemaMismatch(f"schema mismatch: unexpected {extra}, missing {missing}")


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` and verify it carries exactly ``schema``."""
    df = spark.read.parquet(path)
    check_schema(df.schema, schema)
    return df


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one named table from a folder of ``<name>.parquet`` tables."""
    path = table_path(tables_dir, name)
    if check and name in DECLARED:
        return read_declared(spark, path, DECLARED[name])
    return spark.read.parquet(path)


def normalize_nan(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every float and double column; keep infinities."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def ingest(spark: SparkSession, source: str, schema: T.StructType, target: str) -> DataFrame:
    """Check ``source`` against ``schema``, normalise NaN and write a typed table.

    Returns the written table read back. The write overwrites ``target``.
    """
    df = normalize_nan(read_declared(spark, source, schema))
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# CSV options that keep every value intact: quotes are doubled (RFC 4180),
# null is written as the token \N and the empty string as "" (the reader
# cannot tell a quoted empty field from an unquoted one), and multi-line
# values are allowed when reading back.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "nullValue": "\\N",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": "",
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# A text of backslashes and an N could be taken for the null token: it gets one more
# backslash in the file and loses it when read back.
_LOOKS_NULL = r"^(\\+N)\z"
_WAS_ESCAPED = r"^\\(\\+N)\z"


def _replace_in_texts(df: DataFrame, pattern: str, by: str) -> DataFrame:
    return df.select(*[F.regexp_replace(qcol(f.name), pattern, by).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else qcol(f.name) for f in df.schema.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder without a row index, replacing what was there."""
    _replace_in_texts(df, _LOOKS_NULL, r"\\$1").write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back what ``write_csv`` has written, with the schema it had."""
    return _replace_in_texts(spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path), _WAS_ESCAPED, "$1")


# Fields that stand for a missing value in CSV files of unknown origin.
MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                  "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]
_WHOLE = r"^[+-]?[0-9]+\z"
_NUMBER = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))\z"


def scan_csv(spark: SparkSession, path: str, text_columns: list[str] | None = None,
             missing_tokens: list[str] = MISSING_TOKENS, line_sep: str | None = None) -> DataFrame:
    """Read a headed CSV file or folder of unknown schema.

    A field that is exactly one of ``missing_tokens``, quoted or not, is null. A column
    whose other fields are all whole numbers is a bigint, one of numbers, or without any
    field, a double; any other, and those in ``text_columns``, stay texts as they are.
    One pass over the file finds the types. As values may hold line breaks, a file is
    read by one task; large exports should be folders of files.
    """
    reader = spark.read.options(header="true", quote='"', escape='"', multiLine="true", mode="FAILFAST",
                                ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    raw = (reader.option("lineSep", line_sep) if line_sep else reader).csv(path)
    texts = raw.select(*[F.when(~qcol(c).isin(missing_tokens), qcol(c)).alias(c) for c in raw.columns])
    open_columns = [c for c in raw.columns if c not in set(text_columns or [])]
    if not open_columns:
        return texts
    tests = []
    for i, c in enumerate(open_columns):
        whole = qcol(c).rlike(_WHOLE) & qcol(c).try_cast("bigint").isNotNull()
        tests += [F.count(qcol(c)).alias(f"n{i}"), F.count_if(whole).alias(f"w{i}"),
                  F.count_if(qcol(c).rlike(_NUMBER)).alias(f"d{i}")]
    found = texts.agg(*tests).first()
    types = {}
    for i, c in enumerate(open_columns):
        if found[f"n{i}"] and found[f"w{i}"] == found[f"n{i}"]:
            types[c] = "bigint"
        elif found[f"d{i}"] == found[f"n{i}"]:
            types[c] = "double"
    return texts.select(*[qcol(c).cast(types[c]).alias(c) if c in types else qcol(c) for c in texts.columns])
