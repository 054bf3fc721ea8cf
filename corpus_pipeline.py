"""From raw documents to packed token sequences, in five stages.

Each stage takes the session, the documents that its predecessor kept and the
folder of input tables. Its result is written as Parquet and read back before
the next one starts. All stages but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import mixing, packing, quality_rules, simhash, toxicity
from refinery.llm.storage import stored
from refinery.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = toxicity.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.with_toxicity(docs, model, *DOCUMENT_COLUMNS)
    return scored.where(F.col("score") < toxicity.TOXIC_SCORE).select(*DOCUMENT_COLUMNS)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.judged(docs.select(*DOCUMENT_COLUMNS)).where("kept").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents and excerpts in the mix of sources, as often as the mix takes them."""
    mixed = mixing.mix_documents(docs.select(*DOCUMENT_COLUMNS))
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of token ids, each with the pieces of documents it holds."""
    return packing.packed_sequences(docs, packing.read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("mixing sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
