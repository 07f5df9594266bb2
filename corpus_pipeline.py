"""Clean a corpus and pack it into training sequences.

Each stage takes ``(spark, docs, base_dir)`` and works on all documents that the one before
kept. Stages are written as Parquet in shared storage, so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyweb.llm import decontamination, packing, pii, simhash, toxicity
from tallyweb.llm.common import table, written
from tallyweb.llm.token_ids import tokenizer_json


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out toxic documents, as a classifier trained on the labelled ones finds them."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, table(spark, base_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, base_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.masked(docs, pii.train(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize the documents and give each piece, with its token ids, its place in a training sequence."""
    return packing.packed_documents(docs, tokenizer_json(packing.TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), "corpus-" + name.replace(" ", "-"))
    return docs
