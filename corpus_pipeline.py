"""Preparation of the documents for training, stage by stage.

Each stage takes the rows that the stage before kept and returns rows with the same columns; the last one
returns where each document lies in the written token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regionpanel.llm.decontamination import without_contaminated
from regionpanel.llm.mixing import mixed_documents
from regionpanel.llm.simhash import without_near_duplicates
from regionpanel.llm.tables import read_source, stored
from regionpanel.llm.token_codes import corpus_token_codes
from regionpanel.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that score as toxic."""
    return without_toxic(docs, read_source(spark, source_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return without_contaminated(docs, read_source(spark, source_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Takes each document as often as its source's target asks for."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Writes the token ids of all documents and returns their places."""
    return corpus_token_codes(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("token_codes", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written and read again by the next stage."""
    docs = read_source(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"pipeline_{name}")
    return docs
