"""Tables stored as folders, files that hold any text, and edge cases of the statistics."""

from __future__ import annotations

import glob
import os
import tempfile
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from tallyweb.operators.stats import association_test, wilson_interval
from tallyweb.plans import approximate, exports, ingest
from tallyweb.sources import schemas, sinks
from tallyweb.sources.landing import read_problems, stream_reader
from tallyweb.streaming import streams

# Made-up names that file formats get wrong easily.
NAMES = ["a\nb", "a\r\nb", "  ", "", "\t", "x\ufffey", "a & <b> \"c\" 'd' &#10; &amp;amp;", "é"]

LANDED = {
    "attrition_survey": [ingest.attrition_survey_ingest],
    "remote_survey": [ingest.remote_survey_ingest, streams.remote_responses_stream_dedup, streams.access_low_stress_cells_stream],
    "item_pages": [ingest.item_pages_ingest, streams.item_first_seen_stream, streams.collaboration_edges_stream],
    "artist_pages": [ingest.artist_pages_ingest, streams.artist_dimension_upsert_stream],
    "playlist_details": [exports.playlist_details_upsert],
}


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("table", LANDED)
def test_a_folder_of_files_reads_like_one_file(spark, table):
    from tests.conftest import data_root

    small = os.path.join(data_root(), "sf0.001")
    folder = tempfile.mkdtemp(prefix="tables-")
    # Exact repeated rows are removed first: which of two copies stays is not fixed.
    spark.read.parquet(f"{small}/{table}.parquet").distinct().repartition(3).write.parquet(f"{folder}/{table}.parquet")
    for job in LANDED[table]:
        landed, single = rows_of(job(spark, folder)), rows_of(job(spark, small))
        assert landed and landed == single, job.__name__


def test_a_backlog_is_landed_in_steps(spark):
    folder = tempfile.mkdtemp(prefix="steps-")
    spark.range(90).selectExpr("id as response_id").repartition(3).write.parquet(f"{folder}/t.parquet")
    source = stream_reader(spark, f"{folder}/t.parquet", schemas.REMOTE_SURVEY, max_files=1)
    query = source.writeStream.format("parquet").option("checkpointLocation", f"{folder}/progress").trigger(
        availableNow=True).start(f"{folder}/out")
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 3
    assert spark.read.parquet(f"{folder}/out").distinct().count() == 90


def test_bad_pages_are_all_quarantined(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    pages = spark.createDataFrame([(None, 1, None, None, None)] * 3 + [("p", None, None, None, None)] * 2, schemas.ITEM_PAGES)
    pages.write.parquet(f"{folder}/item_pages.parquet")
    ingest.ingest_items(spark, f"{folder}/item_pages.parquet", f"{folder}/items")
    assert read_problems(spark, f"{folder}/items", "playlist_id string").count() == 5


def test_graphml_holds_any_text(spark):
    folder = tempfile.mkdtemp(prefix="graph-")
    nodes = spark.createDataFrame([(str(i), n, n, n, n) for i, n in enumerate(NAMES)], "id string, name string, genres string, label string, artist_name string")
    edges = spark.createDataFrame([("0", "1", 2)], "source string, target string, weight long")
    sinks.write_graphml(nodes, edges, f"{folder}/g", parts=3)
    text = "".join(open(p, encoding="utf-8", newline="").read() for p in sorted(glob.glob(f"{folder}/g/part-*")))
    want = [n.replace("\ufffe", "") for n in NAMES]
    found = ET.fromstring(text).iter("{http://graphml.graphdrawing.org/xmlns}node")
    assert {n.get("id"): n[0].text or "" for n in found} == {str(i): n for i, n in enumerate(want)}
    back = sinks.read_graphml_elements(spark, f"{folder}/g").where("element = 'node'").collect()
    assert {r.id: r.name for r in back} == {str(i): n for i, n in enumerate(want)}


def test_csv_keeps_empty_text_and_null_apart(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    names = [n for n in NAMES if "\r" not in n]
    rows = [(str(i), n) for i, n in enumerate([*names, None])]
    sinks.write_csv(spark.createDataFrame(rows, "id string, name string"), f"{folder}/t")
    assert sorted(map(tuple, sinks.read_csv_folder(spark, f"{folder}/t", "id string, name string").collect())) == sorted(rows)


def test_interval_encloses_the_rate(spark):
    pairs = [(k, n) for n in range(1, 40) for k in range(n + 1)]
    df = spark.createDataFrame(pairs, "k long, n long").withColumn("i", wilson_interval(F.col("k"), F.col("n")))
    assert df.where("i.lo > k / n or i.hi < k / n").count() == 0


def test_association_of_no_rows_has_total_zero(spark):
    empty = spark.createDataFrame([], "a int, b int")
    assert [r.n for r in association_test(empty, "a", "b").collect()] == [0]


def test_playlist_of_empty_pages_counts(spark):
    folder = tempfile.mkdtemp(prefix="empty-")
    pages = spark.createDataFrame([("p", 1, None, 0, [])], schemas.ITEM_PAGES)
    pages.write.parquet(f"{folder}/item_pages.parquet")
    got = approximate.approx_distinct_artists_per_playlist(spark, folder).collect()
    assert [tuple(r) for r in got] == [("p", 0, 0)]
