"""From raw documents to packed training sequences.

Each stage takes what its predecessor kept, is written as Parquet and read again:
junk and toxic documents go, then lines that another document has, near-duplicate
documents but one of each group, and documents with passages of the benchmark. What is
left is tokenised and packed.

Null texts count as empty and stay. Rows that repeat a doc_id are documents of their own, so of
equal ones the near-duplicate stage keeps one. Further columns stay as they are, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.decontamination import benchmark_passages
from ordermart.llm.line_dedup import without_repeated_lines
from ordermart.llm.packing import packed
from ordermart.llm.quality import accepted
from ordermart.llm.simhash import one_of_each_group
from ordermart.llm.storage import read_table, stored, unused


def _beside(docs: DataFrame, names: tuple[str, ...]) -> tuple[DataFrame, list[Column]]:
    """The documents with new names for columns that a stage would replace, and all columns under their old names."""
    aside = {c: unused(docs, f"_{c}") for c in docs.columns if c.lower() in names}
    return docs.withColumnsRenamed(aside), [F.col(aside.get(c, c)).alias(c) for c in docs.columns]


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are neither junk nor toxic."""
    return accepted(docs, read_table(spark, sf_dir, "labels"))


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has; those left with no text go."""
    renamed, columns = _beside(docs, ("n_lines", "n_dropped"))
    kept = without_repeated_lines(renamed).filter("n_dropped = 0 or trim(text) <> ''").select(columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_group(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    renamed, columns = _beside(docs, ("n_words", "n_hit", "passages", "item_ids"))
    return benchmark_passages(renamed, read_table(spark, sf_dir, "benchmark")).filter("n_hit = 0").select(columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, cut and packed into training sequences."""
    return packed(docs, with_ids=True)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", new_lines),
    ("near-duplicate documents", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
