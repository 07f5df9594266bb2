"""File outputs of the network job: multi-credit tracks as CSV and the graph as GraphML,
plus the playlist-detail upsert. Query forms write into a fresh folder under the
checkpoint root and return what was written, read back from the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweb.operators.relational import best_by
from tallyweb.plans.network import Network, export_attributes
from tallyweb.session import fresh_run_dir
from tallyweb.sources.sinks import read_csv_folder, read_graphml_elements, write_csv, write_graphml
from tallyweb.sources import schemas
from tallyweb.sources.landing import land_updates, read_latest, stream_reader
from tallyweb.sources.tables import table_path

TRACKS_CSV_SCHEMA = "track_id string, track_name string, artist_ids string, artist_names string"


def tracks_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    out = f"{fresh_run_dir(spark, 'tracks_csv_export')}/tracks"
    write_csv(Network(spark, base_dir).multi, out, mode="overwrite")
    return read_csv_folder(spark, out, TRACKS_CSV_SCHEMA)


def export_graph(net: Network, path: str, mode: str = "errorifexists") -> None:
    """Write the filtered graph as GraphML with name, genres, label and artist_name per node."""
    v = export_attributes(net.sub_vertices).withColumnRenamed("artist_id", "id")
    e = net.sub_edges.select(F.col("src").alias("source"), F.col("dst").alias("target"), "weight")
    write_graphml(v, e, path, mode=mode)


def graphml_export(spark: SparkSession, base_dir: str) -> DataFrame:
    out = f"{fresh_run_dir(spark, 'graphml_export')}/graph.graphml"
    export_graph(Network(spark, base_dir), out)
    return read_graphml_elements(spark, out)


# ------------------------------------------------------------------ playlist detail upsert

DETAIL_COLUMNS = ("id", "name", "description", "followers", "tracks", "owner_name", "fetched_at")


def flatten_details(details: DataFrame) -> DataFrame:
    return details.select(
        "id", "name", "description", F.col("followers.total").alias("followers"),
        F.col("tracks.total").alias("tracks"), F.col("owner.display_name").alias("owner_name"), "fetched_at",
    )


def upsert_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of flattened detail rows into the current table, latest response winning.

    The merge keeps, per id, the row greatest in (fetched_at, followers with NULL
    lowest). That choice is associative, commutative and idempotent, so batches may be
    applied in any order and any number of times with the same final table.
    """
    both = batch if current is None else current.unionByName(batch)
    order = F.struct(F.col("fetched_at"), F.col("followers").isNotNull(), F.col("followers"))
    return best_by(both, "id", order, [c for c in DETAIL_COLUMNS if c != "id"]).select(*DETAIL_COLUMNS)


def playlist_details_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail responses merged into the current table as a stream of batches.

    Each micro-batch updates the per-id best row (latest fetch, then most followers) in
    the streaming state and appends the changed ids to an update log; the current table
    is the latest log row per id. A replayed batch rewrites identical rows, so applying a
    batch twice changes nothing, and arrival order does not matter because the kept row
    is a maximum.
    """
    run = fresh_run_dir(spark, "playlist_details_upsert")
    src = stream_reader(spark, table_path(base_dir, "playlist_details"), schemas.PLAYLIST_DETAILS)
    flat = flatten_details(src)
    order = F.struct(F.col("fetched_at"), F.col("followers").isNotNull(), F.col("followers"))
    packed = F.struct(*[F.col(c) for c in DETAIL_COLUMNS if c != "id"])
    current = flat.groupBy("id").agg(F.max_by(packed, order).alias("d"))
    land_updates(current, f"{run}/current", f"{run}/_checkpoint")
    latest = read_latest(spark, f"{run}/current", ["id"])
    return latest.select("id", *[F.col(f"d.{c}").alias(c) for c in DETAIL_COLUMNS if c != "id"])
