"""From raw documents to packed training sequences, stage by stage.

``run`` applies the stages to the ``documents`` table. Each stage's result is written as Parquet to the cluster's
shared folder and read again by the next, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.llm.packing import packed_sequences
from tallyforge.llm.quality import quality_scores
from tallyforge.llm.secret_scan import without_secrets
from tallyforge.llm.similarity_join import similar_documents
from tallyforge.llm.source_mix import mixed_sources
from tallyforge.llm.staging import documents, stored
from tallyforge.sources.tables import read_table

#: Column that names a row by its doc_id and text while a stage decides on it; ids can be null or stand for several texts.
KEY = "corpus_row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, F.xxhash64(F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    keyed = _keyed(docs)
    scores = quality_scores(keyed, read_table(spark, sf_dir, "labels"), carry=[KEY])
    return keyed.join(scores.filter("predicted = 0").select(KEY), KEY, "left_anti").drop(KEY)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates, null ids last; everything else without a double stays."""
    keyed = _keyed(docs)
    classes = similar_documents(keyed.select(F.col(KEY).alias("doc_id"), "text")).select(F.col("doc_id").alias(KEY), "class_id")
    members = keyed.select(KEY, "doc_id").distinct().join(classes.distinct(), KEY)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", KEY))
    kept = members.groupBy("class_id").agg(first.alias("first")).select(F.col("first")[KEY].alias(KEY))
    return keyed.join(kept, KEY, "left_semi").dropDuplicates([KEY]).drop(KEY)


def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their secrets masked and their lengths brought up to date."""
    return without_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def balanced_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that large sources give way to small ones, in random order."""
    return mixed_sources(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenised documents packed into sequences of the permitted lengths."""
    return packed_sequences(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", one_of_each),
    ("secret scan", masked_secrets),
    ("source mix", balanced_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
