"""Readers for the landed tables and CSV extracts.

Parquet scans are declared lazily: Catalyst prunes columns (nested fields included)
and pushes filters into the scan, so a job that needs two columns reads two columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyweb.functions.cleaning import MISSING_TOKENS, coerce_numeric, is_number_text, null_missing
from tallyweb.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one landed table ``<base_dir>/<name>.parquet``, optionally against a declared schema."""
    reader = spark.read
    if schema is None:
        schema = schemas.DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_csv_text(spark: SparkSession, path: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read a CSV extract with a header, every cell as text and no white-space trimming."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if columns is not None:
        reader = reader.schema(StructType([StructField(c, StringType()) for c in columns]))
    return reader.csv(path)


def null_missing_tokens(df: DataFrame, columns: Iterable[str] | None = None,
                        tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Replace cells equal to a missing-value token by NULL in the given string columns."""
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    cols = [c for c in (columns if columns is not None else df.columns) if c in string_cols]
    return df.withColumns({c: null_missing(F.col(c), tokens) for c in cols})


def with_number_columns(df: DataFrame) -> DataFrame:
    """Turn text columns into doubles where every value is null or a number.

    One pass over the table decides for all columns. A column without any value stays text.
    """
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not text:
        return df
    numeric = df.agg(*[F.bool_and(is_number_text(F.col(f"`{c}`"))).alias(c) for c in text]).first()
    return df.withColumns({c: coerce_numeric(F.col(f"`{c}`")) for c, yes in zip(text, numeric) if yes})


def read_csv(spark: SparkSession, path: str, tokens: Iterable[str] = MISSING_TOKENS,
             columns: Iterable[str] | None = None, numbers: bool = False) -> DataFrame:
    """CSV extract as text with the missing-value tokens nulled.

    With ``numbers``, columns that hold nothing but numbers become doubles.
    """
    df = null_missing_tokens(read_csv_text(spark, path, columns), tokens=tokens)
    return with_number_columns(df) if numbers else df
