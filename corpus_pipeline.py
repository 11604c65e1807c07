"""Pipeline stages that prepare a training corpus, from raw documents to token IDs.

Each stage takes the Spark session, the previous stage's output, and the data directory.
All but the last preserve the `documents` schema. Each stage's output is materialized as Parquet
on shared storage, so losing an executor requires recomputing only part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from clicksieve.llm.corpus import read_table
from clicksieve.llm.decontamination import drop_contaminated
from clicksieve.llm.language import LanguageProfiles
from clicksieve.llm.lattice import Vocabulary
from clicksieve.llm.near_duplicates import drop_near_duplicates
from clicksieve.llm.repeats import drop_repeats
from clicksieve.llm.tokenization import encode
from clicksieve.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text is identified as one of the languages labeled in `lang`.

    Texts that are null, contain no letters or match no language are dropped. A row's own `lang`
    may be null; if all labels are null, there are no known languages and the result is empty.
    """
    return LanguageProfiles.fit(docs).keep_identified(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest ID, per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of 200 bytes or more, and recompute `n_chars`.

    A document is dropped only if all of its text is removed; null and empty texts are kept.
    """
    return drop_repeats(docs).withColumn("n_chars", length("text").cast("bigint"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the stored benchmark; null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with SentencePiece `ids`, preserving nulls, and check round-trip decoding."""
    return encode(docs, Vocabulary.load())


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", decontaminate),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the stored documents. An empty table produces an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
