"""Declared schemas of the landed survey and catalogue tables.

Jobs read against these instead of trusting the files, so a drifted file fails loudly
(or lands in a quarantine) rather than silently changing types. Every answer of the two
surveys is text: extracts arrive as CSV and parsing is the job's responsibility.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


TOTAL = _s(("total", LongType()))

ATTRITION_SURVEY = _s(
    ("employee_id", LongType()),
    ("Department", StringType()),
    ("ReasonForLeaving", StringType()),
    ("JobSatisfactionScore", StringType()),
    ("StressLevelScore", StringType()),
    ("exit_recorded_at", TimestampType()),
)

REMOTE_SURVEY = _s(
    ("response_id", LongType()),
    ("Employee_ID", StringType()),
    ("Region", StringType()),
    ("Job_Role", StringType()),
    ("Work_Location", StringType()),
    ("Stress_Level", StringType()),
    ("Access_to_Mental_Health_Resources", StringType()),
    ("Company_Support_for_Remote_Work", StringType()),
    ("Work_Life_Balance_Rating", StringType()),
    ("submitted_at", TimestampType()),
)

SEED_PLAYLISTS = _s(("pos", IntegerType()), ("id", StringType()), ("name", StringType()), ("type", StringType()))

PLAYLIST_DETAILS = _s(
    ("id", StringType()),
    ("name", StringType()),
    ("description", StringType()),
    ("followers", TOTAL),
    ("tracks", TOTAL),
    ("owner", _s(("display_name", StringType()))),
    ("fetched_at", TimestampType()),
)

SEARCH_RESULT = _s(
    ("id", StringType()),
    ("name", StringType()),
    ("description", StringType()),
    ("followers", TOTAL),
    ("owner", _s(("display_name", StringType()))),
    ("tracks", TOTAL),
)

SEARCH_PAGES = _s(
    ("term_pos", LongType()),
    ("search_term", StringType()),
    ("fetched_at", TimestampType()),
    ("playlists", _s(("items", ArrayType(SEARCH_RESULT)))),
)

CREDIT = _s(("id", StringType()), ("name", StringType()))

TRACK = _s(
    ("id", StringType()),
    ("name", StringType()),
    ("popularity", IntegerType()),
    ("artists", ArrayType(CREDIT)),
)

ITEM = _s(("added_at", StringType()), ("is_local", BooleanType()), ("track", TRACK))

ITEM_PAGES = _s(
    ("playlist_id", StringType()),
    ("page_no", IntegerType()),
    ("fetched_at", TimestampType()),
    ("total", IntegerType()),
    ("items", ArrayType(ITEM)),
)

ARTIST = _s(
    ("id", StringType()),
    ("name", StringType()),
    ("genres", ArrayType(StringType())),
    ("popularity", IntegerType()),
    ("followers", TOTAL),
)

ARTIST_PAGES = _s(("batch_no", LongType()), ("fetched_at", TimestampType()), ("artists", ArrayType(ARTIST)))

DECLARED: dict[str, StructType] = {
    "attrition_survey": ATTRITION_SURVEY,
    "remote_survey": REMOTE_SURVEY,
    "seed_playlists": SEED_PLAYLISTS,
    "playlist_details": PLAYLIST_DETAILS,
    "search_pages": SEARCH_PAGES,
    "item_pages": ITEM_PAGES,
    "artist_pages": ARTIST_PAGES,
}
