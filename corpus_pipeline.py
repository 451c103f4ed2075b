"""A cleaning pipeline that turns raw documents into packed training sequences.

``STAGES`` lists its steps in order. Each takes the session, the documents
that the step before it kept, and the folder of the input tables, and returns
the documents to go on with; the last returns the packed pieces.

1. Documents that mostly repeat themselves, or hold hardly any words, go.
2. Lines that repeat an earlier line of the corpus are cut.
3. Of each group of near-duplicate documents, one stays.
4. Personal data is masked.
5. Documents are tokenised and cut into sequences of power-of-two lengths.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from qastar.llm.inputs import read_table
from qastar.llm.line_dedup import drop_repeated_lines
from qastar.llm.near_duplicates import drop_near_duplicates
from qastar.llm.packing import pack
from qastar.llm.personal_data import mask_personal_data
from qastar.llm.repetition import drop_repetitive
from qastar.llm.tables import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_repetitive(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``, each written to the shared folder before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name)
    return docs
