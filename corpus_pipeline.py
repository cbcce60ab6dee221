"""From raw documents to packed training sequences, stage by stage.

Every stage takes what the one before it kept and wrote. All but the last return
the columns of ``documents``; the last returns the pieces of the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.lines import without_near_lines
from meterflow.llm.near_documents import one_of_each_group
from meterflow.llm.packing import pack_documents
from meterflow.llm.quality import good_documents
from meterflow.llm.repeated_passages import without_repeated_passages
from meterflow.llm.tables import Workspace
from meterflow.llm.word_cache import tokenizer_file


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as long as the text now is."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_bad_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the compression classifier takes for good text."""
    return good_documents(spark, docs, folder)


def drop_near_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without lines that nearly repeat an earlier one."""
    return _counted(without_near_lines(docs))


def drop_near_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without strings of 200 bytes or more that occur elsewhere too."""
    return _counted(without_repeated_passages(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The texts as token ids, packed into sequences of 4096."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality classifier", drop_bad_documents),
    ("line dedup", drop_near_lines),
    ("near-duplicate documents", drop_near_documents),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages over the ``documents`` table; each stage's result is written before the next reads it."""
    space = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = space.save(stage(spark, docs, folder), f"stage-{number}")
    return docs
