"""Landing jobs: typed, keyed, restart-safe tables from the raw extracts and responses.

Each ``ingest_*`` function lands a source in a folder that the caller names, and returns the table.
Called again with the same folder, it lands only what has arrived since, also after a stop. Input that
can't be read as it should be is kept beside the table; see ``read_problems``.

The named queries land a table of ``base_dir``, in a new folder unless ``folder`` is given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweb.functions.cleaning import coerce_numeric, encode_ordinal, normalize_flag, null_missing
from tallyweb.plans.remote import ACCESS_RAW, STRESS_RAW, encode_columns
from tallyweb.session import fresh_run_dir
from tallyweb.sources import schemas
from tallyweb.sources.landing import land_checked, read_landed, stream_reader
from tallyweb.sources.tables import table_path


def unread(cells: dict[str, Column]) -> Column:
    """A problem for each of the named text cells that holds a value but could not be read.

    ``cells`` maps a raw column to the value that was read from it.
    """
    flaws = [F.when(null_missing(name).isNotNull() & value.isNull(), F.struct(F.lit(name).alias("column"), F.col(name).alias("raw_text")))
             for name, value in cells.items()]
    return F.filter(F.array(*flaws), lambda p: p.isNotNull())


# ------------------------------------------------------------------ attrition extract

SCORES = ("JobSatisfactionScore", "StressLevelScore")
ATTRITION_TABLE = ("employee_id bigint, Department string, ReasonForLeaving string, JobSatisfactionScore double, "
                   "StressLevelScore double, exit_recorded_at timestamp")


def typed_attrition(raw: DataFrame) -> DataFrame:
    """Missing-value tokens as null in every text column, scores as doubles, other text unchanged.

    A score that is missing or unreadable is null; scores are not clamped.
    """
    text = {c: null_missing(c) for c in ("Department", "ReasonForLeaving")}
    return raw.withColumns(text | {c: coerce_numeric(null_missing(c)) for c in SCORES})


def ingest_attrition(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Land the attrition extract, a row for each employee; problems are unreadable scores."""
    src = stream_reader(spark, source, schemas.ATTRITION_SURVEY).dropDuplicates(["employee_id"])
    flaws = unread({c: coerce_numeric(null_missing(c)) for c in SCORES})
    land_checked(typed_attrition(src.withColumns({"problems": flaws, "is_row": F.lit(True)})), folder)
    return read_landed(spark, folder, ATTRITION_TABLE)


def attrition_survey_ingest(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    return ingest_attrition(spark, table_path(base_dir, "attrition_survey"), folder or fresh_run_dir(spark, "attrition_survey_ingest"))


# ------------------------------------------------------------------ remote-work survey

REMOTE_TABLE = ("response_id bigint, Employee_ID string, Region string, Job_Role string, Work_Location string, stress_level int, "
                "access_flag int, company_support double, work_life_balance double, submitted_at timestamp")
REMOTE_COLUMNS = tuple(field.split()[0] for field in REMOTE_TABLE.split(", "))


def ingest_remote(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Land the remote-work survey, a row for each response; problems are answers without a code."""
    src = stream_reader(spark, source, schemas.REMOTE_SURVEY).dropDuplicates(["response_id"])
    # Taken from the raw answers: names ignore case, so the encoded stress level replaces the raw one.
    flaws = unread({STRESS_RAW: encode_ordinal(null_missing(STRESS_RAW)), ACCESS_RAW: normalize_flag(null_missing(ACCESS_RAW))})
    checked = encode_columns(src.withColumns({"problems": flaws, "is_row": F.lit(True)}))
    land_checked(checked.select(*REMOTE_COLUMNS, "problems", "is_row"), folder)
    return read_landed(spark, folder, REMOTE_TABLE)


def remote_survey_ingest(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    return ingest_remote(spark, table_path(base_dir, "remote_survey"), folder or fresh_run_dir(spark, "remote_survey_ingest"))


# ------------------------------------------------------------------ item pages

ITEM_TABLE = ("playlist_id string, page_no int, item_pos int, fetched_at timestamp, added_at timestamp, is_local boolean, track_id string, "
              "track_name string, popularity int, artist_ids array<string>, artist_names array<string>, n_credits int")


def flatten_items(pages: DataFrame) -> DataFrame:
    """One typed row per item of each page, in page order; null tracks give null track fields.

    A page without a key or an item list gives no row but a problem, which holds the page as JSON.
    """
    bad = F.expr("playlist_id is null or page_no is null or items is null")
    page = F.struct(F.lit("items").alias("column"), F.to_json(F.struct(*pages.columns)).alias("raw_text"))
    ex = pages.withColumn("problems", F.when(bad, F.array(page))).select("playlist_id", "page_no", "fetched_at", "problems", F.posexplode_outer(F.when(~bad, F.col("items"))).alias("item_pos", "it"))
    credits = F.col("it.track.artists")
    return ex.select(
        "playlist_id", "page_no", F.col("item_pos").cast("int").alias("item_pos"), "fetched_at",
        F.try_to_timestamp(F.col("it.added_at")).alias("added_at"),
        F.col("it.is_local").alias("is_local"),
        F.col("it.track.id").alias("track_id"), F.col("it.track.name").alias("track_name"),
        F.col("it.track.popularity").alias("popularity"),
        F.transform(credits, lambda c: c["id"]).alias("artist_ids"),
        F.transform(credits, lambda c: c["name"]).alias("artist_names"),
        F.when(credits.isNotNull(), F.size(credits)).cast("int").alias("n_credits"),
        "problems", F.col("item_pos").isNotNull().alias("is_row"),
    )


def ingest_items(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Land the items of each page once; problems are the pages that can't be flattened."""
    src = stream_reader(spark, source, schemas.ITEM_PAGES)
    # A page without a key is no copy of another; one without items is known by its whole content.
    place = F.concat_ws(":", "_metadata.file_path", "_metadata.row_index")
    key = F.when(F.expr("playlist_id is null or page_no is null"), place).when(F.col("items").isNull(), F.to_json(F.struct(*src.columns)))
    once = src.withColumn("content", key).dropDuplicates(["playlist_id", "page_no", "content"]).drop("content")
    land_checked(flatten_items(once), folder)
    return read_landed(spark, folder, ITEM_TABLE)


def item_pages_ingest(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    return ingest_items(spark, table_path(base_dir, "item_pages"), folder or fresh_run_dir(spark, "item_pages_ingest"))


# ------------------------------------------------------------------ artist pages

ARTIST_TABLE = ("batch_no bigint, entry_pos int, fetched_at timestamp, artist_id string, name string, genres array<string>, "
                "popularity int, followers bigint")


def flatten_artists(batches: DataFrame) -> DataFrame:
    """One row per artist that a batch returned; its first row carries the number of unknown ids as a problem."""
    unknown = F.size(F.filter("artists", lambda a: a.isNull()))
    ex = batches.select("batch_no", "fetched_at", unknown.alias("unknown"), F.posexplode_outer("artists").alias("entry_pos", "a"))
    count = F.struct(F.lit("artists").alias("column"), F.col("unknown").cast("string").alias("raw_text"))
    first = F.coalesce(F.col("entry_pos") == 0, F.lit(False)) & (F.col("unknown") > 0)
    return ex.select(
        "batch_no", F.col("entry_pos").cast("int").alias("entry_pos"), "fetched_at",
        F.col("a.id").alias("artist_id"), F.col("a.name").alias("name"),
        F.coalesce(F.col("a.genres"), F.array().cast("array<string>")).alias("genres"),
        F.col("a.popularity").alias("popularity"), F.col("a.followers.total").alias("followers"),
        F.when(first, F.array(count)).alias("problems"), F.col("a").isNotNull().alias("is_row"),
    )


def ingest_artists(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Land the artists of each batch once; problems hold the number of unknown ids of a batch."""
    land_checked(flatten_artists(stream_reader(spark, source, schemas.ARTIST_PAGES).dropDuplicates(["batch_no"])), folder)
    return read_landed(spark, folder, ARTIST_TABLE)


def artist_pages_ingest(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    return ingest_artists(spark, table_path(base_dir, "artist_pages"), folder or fresh_run_dir(spark, "artist_pages_ingest"))
