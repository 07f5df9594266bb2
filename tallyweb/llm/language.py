"""Language identification by compression.

For each language a piece of known text serves as a Zstandard raw-content dictionary. A text
is written in the language whose dictionary makes it smallest. Texts are compressed in short
pieces, since a long text would soon be compressed by its own words instead of the
dictionary's; the sizes of all pieces of the whole text are added up. Only letters count:
texts are lower-cased and everything else becomes a space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweb.llm.common import held_out, table

# A dictionary is made of excerpts from about this many documents of its language.
SAMPLE_DOCUMENTS = 1000
EXCERPT_CHARS = 300
DICTIONARY_BYTES = 256 * 1024
PIECE_CHARS = 4096
LEVEL = 9
# A result is rejected if the best size is not smaller than the second by this share.
MIN_MARGIN = 0.01
UNKNOWN = "und"


def letters(text: str) -> Column:
    """The lower-case words of a text column, separated by single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "))


def learn_dictionaries(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> dict[str, bytes]:
    """One dictionary per language from ``docs`` (``doc_id``, ``text``, ``lang``).

    The sample is bounded: a hash of the id picks about ``documents`` documents of each
    language, and each gives an excerpt from its middle. Rows without text or language are
    left out. Returns the dictionaries by language, the most frequent language first.
    """
    known = docs.where("lang is not null and text is not null")
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    picked = known.join(F.broadcast(counts), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < documents * (1 << 30) / F.col("n"))
    start = F.greatest(F.lit(1), F.expr(f"cast((length(letters) - {EXCERPT_CHARS}) / 2 as int)"))
    rows = picked.select("lang", "n", F.xxhash64("doc_id").alias("at"), letters("text").alias("letters")).select(
        "lang", "n", "at", F.substring("letters", start, F.lit(EXCERPT_CHARS)).alias("excerpt")).collect()
    parts: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (-r.n, r.lang, r.at, r.excerpt)):
        parts.setdefault(r.lang, []).append(r.excerpt)
    return {lang: " ".join(p).encode()[-DICTIONARY_BYTES:] for lang, p in parts.items()}


class Classifier:
    """Compressors for each language, built once per Python worker."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.langs = list(dictionaries)
        self.with_dict = []
        for lang in self.langs:
            d = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            d.precompute_compress(level=LEVEL)
            self.with_dict.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=d, write_content_size=False))

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language of a text of letters, score from 0 to 1 and whether the margin is wide."""
        if not self.langs or not text:
            return UNKNOWN, 0.0, False
        sizes = np.zeros(len(self.langs))
        for at in range(0, len(text), PIECE_CHARS):
            piece = text[at:at + PIECE_CHARS].encode()
            sizes += [len(c.compress(piece)) for c in self.with_dict]
        order = np.argsort(sizes, kind="stable")
        best = sizes[order[0]]
        margin = 1 - best / sizes[order[1]] if len(order) > 1 else 1.0
        return self.langs[order[0]], float(1 - 0.5 * np.exp(-margin / 0.02)), bool(margin >= MIN_MARGIN)


def with_language(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``confident`` to ``docs`` (``text`` and any others).

    Null texts and texts without a letter are ``und`` with score 0. Equal sizes go to the
    most frequent language and are not confident.
    """
    sent = docs.sparkSession.sparkContext.broadcast(dictionaries)

    @F.pandas_udf("lang_pred string, score double, confident boolean")
    def classify(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        c = Classifier(sent.value)
        for texts in parts:
            yield pd.DataFrame([c.classify(t) for t in texts], columns=["lang_pred", "score", "confident"])

    found = docs.select(F.struct("*").alias("row"), classify(letters("text")).alias("found"))
    return found.select("row.*", "found.*")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learnt outside the held-out fifth."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    dictionaries = learn_dictionaries(docs.where(~held_out()))
    return with_language(docs.select("doc_id", "text", held_out().alias("held_out")), dictionaries).drop("text")
