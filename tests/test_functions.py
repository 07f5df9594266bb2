"""Column helpers and small relational operators on made-up rows, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyweb.functions import arrays as A
from tallyweb.functions import cleaning as C
from tallyweb.functions.numeric import percent, round_even
from tallyweb.operators import relational as R


def test_keyword_matching(spark):
    rows = [(["music therapy"],), (["Rap"],), (["hip", "hop"],), (["hip-hop"],), (["hiphop"],), ([],), (None,),
            (["uk rap", "pop"],)]
    df = spark.createDataFrame(rows, "g array<string>")
    got = [r.m for r in df.select(A.matches_keywords("g").alias("m")).collect()]
    assert got == [True, True, True, False, False, False, False, True]


def test_unordered_pairs_and_pluck(spark):
    df = spark.createDataFrame([(["b", "a", "a", "", None, "c"],), (["x"],), ([],)], "ids array<string>")
    got = [[(p.src, p.dst) for p in r.p] for r in df.select(A.unordered_pairs("ids").alias("p")).collect()]
    assert got == [[("a", "b"), ("a", "c"), ("b", "c")], [], []]
    credits = spark.createDataFrame([([("1", "A"), (None, "B"), ("", None), ("1", "A")],)],
                                    "c array<struct<id string, name string>>")
    r = credits.select(A.pluck("c", "id").alias("i"), A.pluck("c", "name").alias("n")).first()
    assert (r.i, r.n) == (["1", "1"], ["A", "B", "A"])


def test_join_tags_and_scale(spark):
    df = spark.createDataFrame([(["a", "b"], 2), ([], 0), (None, 1)], "g array<string>, w long")
    got = [(r.t, r.s) for r in df.select(A.join_tags("g").alias("t"), A.linear_scale("w").alias("s")).collect()]
    assert got == [("a, b", 260), ("", 200), ("", 230)]


def test_flags_levels_and_tokens(spark):
    # Made-up answer texts in the spellings the encoders must handle.
    rows = [(" YES ", "Low"), ("Yes ", "low"), ("not available", "Medium "), ("None", "High"), ("none", "2"),
            ("1.0", None), ("maybe", "HIGH"), ("Y", "Medium")]
    df = spark.createDataFrame(rows, "a string, s string")
    out = df.select(C.normalize_flag(C.null_missing("a")).alias("f"), C.encode_ordinal(C.null_missing("s")).alias("l"))
    got = [(r.f, r.l) for r in out.collect()]
    assert got == [(1, 1), (1, None), (0, None), (None, 3), (0, None), (None, None), (None, None), (1, 2)]


def test_strip_handles_unicode_space(spark):
    df = spark.createDataFrame([("  Resignation\t",), ("　resignation ",), ("Résignation",)], "r string")
    got = [r.x for r in df.select(C.fold_label("r").alias("x")).collect()]
    assert got == ["resignation", "resignation", "résignation"]


def test_round_even_and_percent(spark):
    df = spark.createDataFrame([(6.25,), (0.15,), (2.5,)], "v double")
    assert [r.x for r in df.select(round_even("v", 1).alias("x")).collect()] == [6.2, 0.2, 2.5]
    p = spark.createDataFrame([(1, 8), (1, 0)], "a long, b long").select(percent("a", "b").alias("p")).collect()
    assert p[0].p == pytest.approx(12.5) and p[1].p is None


def test_select_present_and_derive_or_null(spark):
    df = spark.createDataFrame([("1", "x")], "Stress_Level string, Region string")
    assert R.select_present(df, ["Work_Life_Balance_Rating", "Region", "Stress_Level"]).columns == ["Region", "Stress_Level"]
    out = R.derive_or_null(df, "Missing_Column", "flag", F.upper, "string")
    assert out.first().flag is None
    out = R.derive_or_null(df, "Region", "flag", F.upper, "string")
    assert out.first().flag == "X"


def test_first_and_best_by_keep_whole_rows(spark):
    df = spark.createDataFrame([("k", 2, "late"), ("k", 1, "early"), ("j", 5, "only")], "key string, pos int, v string")
    first = {r.key: r.v for r in R.first_by(df, "key", ["pos"]).collect()}
    assert first == {"k": "early", "j": "only"}
    best = {r.key: r.v for r in R.best_by(df, "key", F.col("pos")).collect()}
    assert best == {"k": "late", "j": "only"}


def test_csv_extract_read_as_text(spark, tmp_path):
    from tallyweb.plans import attrition as AT
    from tallyweb.sources.tables import read_csv

    # A made-up extract: quoted fields, padding, missing tokens and junk scores.
    text = ('employee_id,ReasonForLeaving,JobSatisfactionScore,StressLevelScore\n'
            '1,Resignation,2,7\n2," resignation ",4,2\n3,NA,3,3\n4,"Layoff, planned",N/A,5\n5,Resignation,abc,6\n')
    path = tmp_path / "extract.csv"
    path.write_text(text, encoding="utf-8")
    df = read_csv(spark, str(path))
    rows = {r.employee_id: r for r in df.collect()}
    assert rows["2"].ReasonForLeaving == " resignation "
    assert rows["3"].ReasonForLeaving is None
    assert rows["4"].ReasonForLeaving == "Layoff, planned" and rows["4"].JobSatisfactionScore is None
    typed = df.withColumn("employee_id", F.col("employee_id").cast("long")).withColumn("Department", F.lit(None).cast("string"))
    assert sorted(r.employee_id for r in AT.clean(typed).collect()) == [1, 2]
