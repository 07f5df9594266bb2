"""Incremental (Structured Streaming) forms of the survey and catalogue jobs.

Sources are read in arrival order. Nothing is dropped for lateness: there is no
watermark, and deduplication or per-key state lives in the checkpoint (RocksDB state
store), so rows that arrive late still count and a re-delivered row counts once.

Stateful results are written as update logs (:func:`land_updates`): each micro-batch
appends the keys it changed, tagged with the batch id, and the current table is the
latest row per key. A restarted query resumes from its last committed batch; a batch
replayed after a failure rewrites identical rows under the same id, so nothing is
double counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweb.functions.arrays import nonempty, unordered_pairs
from tallyweb.plans.network import explode_page_tracks, page_track_fields
from tallyweb.plans.remote import cells_from_levels, encode_columns, flag_levels
from tallyweb.session import fresh_run_dir
from tallyweb.sources import schemas
from tallyweb.sources.landing import land, land_updates, read_latest, stream_reader
from tallyweb.sources.tables import table_path


# ------------------------------------------------------------------ survey submissions

def dedup_responses(spark: SparkSession, source: str, target: str, checkpoint: str) -> DataFrame:
    """Distinct survey responses with encoded answers, landed incrementally."""
    src = stream_reader(spark, source, schemas.REMOTE_SURVEY).dropDuplicates(["response_id"])
    enc = encode_columns(src).select("response_id", "submitted_at", "stress_level", "access_flag")
    land(enc, target, checkpoint)
    return spark.read.parquet(target)


def remote_responses_stream_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    run = fresh_run_dir(spark, "remote_responses_stream_dedup")
    return dedup_responses(spark, table_path(base_dir, "remote_survey"), f"{run}/table", f"{run}/_checkpoint")


def running_level_counts(spark: SparkSession, source: str, log: str, checkpoint: str) -> DataFrame:
    """Running counts per (stress level, access flag) over distinct responses."""
    src = stream_reader(spark, source, schemas.REMOTE_SURVEY).dropDuplicates(["response_id"])
    enc = encode_columns(src).filter(F.col("stress_level").isNotNull())
    counts = enc.groupBy(F.col("stress_level").cast("double").alias("stress_level"), "access_flag").agg(
        F.count(F.lit(1)).alias("w")
    )
    land_updates(counts, log, checkpoint)
    return read_latest(spark, log, ["stress_level", "access_flag"])


def access_low_stress_cells_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    run = fresh_run_dir(spark, "access_low_stress_cells_stream")
    levels = running_level_counts(spark, table_path(base_dir, "remote_survey"), f"{run}/levels", f"{run}/_checkpoint")
    levels = levels.withColumn("stress_level", F.when(F.col("stress_level") < 0, 0.0).otherwise(F.col("stress_level")))
    return cells_from_levels(flag_levels(levels)).select("access_flag", "low_stress", "observed")


# ------------------------------------------------------------------ item pages

def _page_items(src: DataFrame) -> DataFrame:
    pages = page_track_fields(src, "fetched_at").dropDuplicates(["playlist_id", "page_no"])
    ex = explode_page_tracks(pages, "playlist_id", "page_no", "fetched_at")
    return ex.select("playlist_id", "page_no", "fetched_at", "item_pos", "track_id", "credits").filter(
        nonempty(F.col("track_id")))


def track_registry(spark: SparkSession, source: str, log: str, checkpoint: str) -> DataFrame:
    """Per (track, playlist): first time seen and item count, maintained incrementally."""
    items = _page_items(stream_reader(spark, source, schemas.ITEM_PAGES))
    agg = items.groupBy("track_id", "playlist_id").agg(
        F.min("fetched_at").alias("first_seen_at"), F.count(F.lit(1)).alias("n_items")
    )
    land_updates(agg, log, checkpoint)
    return read_latest(spark, log, ["track_id", "playlist_id"])


def item_first_seen_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    run = fresh_run_dir(spark, "item_first_seen_stream")
    reg = track_registry(spark, table_path(base_dir, "item_pages"), f"{run}/registry", f"{run}/_checkpoint")
    return reg.groupBy("track_id").agg(
        F.min("first_seen_at").alias("first_seen_at"),
        F.sum("n_items").cast("long").alias("n_items"),
        F.count(F.lit(1)).alias("n_playlists"),
    )


def earliest_occurrences(spark: SparkSession, source: str, log: str, checkpoint: str) -> DataFrame:
    """Per track, the occurrence smallest in (fetched_at, playlist, page, position), kept
    current as pages arrive; an earlier occurrence arriving late replaces it."""
    items = _page_items(stream_reader(spark, source, schemas.ITEM_PAGES))
    first = items.groupBy("track_id").agg(
        F.min(F.struct("fetched_at", "playlist_id", "page_no", "item_pos", "credits")).alias("o")
    )
    land_updates(first, log, checkpoint)
    return read_latest(spark, log, ["track_id"])


def collaboration_edges_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    run = fresh_run_dir(spark, "collaboration_edges_stream")
    occ = earliest_occurrences(spark, table_path(base_dir, "item_pages"), f"{run}/occurrences", f"{run}/_checkpoint")
    multi = occ.filter(F.size("o.credits") >= 2).select(F.transform("o.credits", lambda c: c["id"]).alias("ids"))
    pairs = multi.select(F.explode(unordered_pairs(F.col("ids"))).alias("p"))
    return pairs.groupBy(F.col("p.src").alias("src"), F.col("p.dst").alias("dst")).agg(F.count(F.lit(1)).alias("weight"))


# ------------------------------------------------------------------ artist details

def artist_upserts(spark: SparkSession, source: str, log: str, checkpoint: str) -> DataFrame:
    """Artist lookup kept current by id; the entry greatest in (batch_no, entry_pos) wins
    regardless of arrival order."""
    src = stream_reader(spark, source, schemas.ARTIST_PAGES).dropDuplicates(["batch_no"])
    ex = src.select("batch_no", F.posexplode("artists").alias("entry_pos", "a"))
    ex = ex.filter(F.col("a").isNotNull() & F.col("a.id").isNotNull())
    entry = F.struct(
        "batch_no", F.col("entry_pos").cast("int").alias("entry_pos"), F.col("a.name").alias("name"),
        F.coalesce(F.col("a.genres"), F.array().cast("array<string>")).alias("genres"),
        F.col("a.popularity").alias("popularity"), F.col("a.followers.total").alias("followers"),
    )
    latest = ex.groupBy(F.col("a.id").alias("artist_id")).agg(F.max(entry).alias("e"))
    land_updates(latest, log, checkpoint)
    return read_latest(spark, log, ["artist_id"])


def artist_dimension_upsert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    run = fresh_run_dir(spark, "artist_dimension_upsert_stream")
    cur = artist_upserts(spark, table_path(base_dir, "artist_pages"), f"{run}/lookup", f"{run}/_checkpoint")
    return cur.select("artist_id", "e.name", "e.genres", "e.popularity", "e.followers", "e.batch_no")
