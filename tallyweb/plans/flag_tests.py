"""Association tests between two flags or labels of other tables.

The same contingency and chi-square operators as the survey study, applied to line
item status flags (overall and per ship year) and to document quality/toxicity labels.
The raw table is reduced once by a partially aggregated count per cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweb.operators.stats import chi_square, contingency, expected_counts
from tallyweb.session import checkpoint_root
from tallyweb.sources.tables import read_table


def _flags(spark: SparkSession, base_dir: str) -> DataFrame:
    li = read_table(spark, base_dir, "lineitem")
    return li.select(
        (F.col("l_linestatus") == F.lit("F")).alias("row"),
        (F.col("l_returnflag") == F.lit("A")).alias("col"),
        F.year("l_shipdate").cast("int").alias("ship_year"),
    )


def _cell(r: bool, c: bool) -> F.Column:
    hit = (F.col("row") == r) & (F.col("col") == c)
    return F.coalesce(F.sum(F.when(hit, F.col("observed"))), F.lit(0)).cast("long")


def flag_association(flags: DataFrame, by: list[str]) -> DataFrame:
    """The four cell counts and the test per group, from one aggregate over the cells."""
    cells = contingency(flags, "row", "col", by=by)
    extra = [_cell(False, False).alias("o_ff"), _cell(False, True).alias("o_ft"),
             _cell(True, False).alias("o_tf"), _cell(True, True).alias("o_tt")]
    test = chi_square(expected_counts(cells, "row", "col", by), "row", "col", by, correction=True, extra=extra)
    return test.select(*by, "o_ff", "o_ft", "o_tf", "o_tt", "n", "chi_square", "p_value", "dof", "cramers_v")


def lineitem_flag_association(spark: SparkSession, base_dir: str) -> DataFrame:
    return flag_association(_flags(spark, base_dir).drop("ship_year"), [])


def lineitem_flag_association_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return flag_association(_flags(spark, base_dir), ["ship_year"])


def labels_quality_toxic_association(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells with expected counts and the table-wide test repeated on every cell.

    The cell table (one row per quality x toxic pair) is checkpointed so the test and the
    per-cell rows share one scan of the labels.
    """
    checkpoint_root(spark)
    labels = read_table(spark, base_dir, "labels").withColumn("__t", F.lit(0))
    cells = contingency(labels, "quality", "toxic", by=["__t"]).checkpoint(eager=True)
    exp = expected_counts(cells, "quality", "toxic", ["__t"])
    test = chi_square(exp, "quality", "toxic", ["__t"], correction=True).drop("n")
    return exp.join(test, "__t").select(
        "quality", "toxic", "observed", "expected", "n", "chi_square", "p_value", "dof", "cramers_v")
