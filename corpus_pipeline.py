"""Pipeline that converts raw documents into packed training sequences using the ``tallystar.llm`` operators.

Each stage takes a SparkSession, the previous stage's output, and the source table directory. All stages except the
last preserve the input columns. Null, empty and very long texts, null and duplicate ids, duplicate rows and empty
tables are handled as defined by the underlying operators.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from tallystar.llm.decontamination import drop_contaminated
from tallystar.llm.lines import strip_boilerplate
from tallystar.llm.quality import drop_low_quality
from tallystar.llm.queries import pack_documents, read_table
from tallystar.llm.simhash import drop_near_duplicates
from tallystar.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source, recompute ``n_chars``, and drop boilerplate-only documents.

    Duplicates count as one page, so even a very large group of them reaches the next stage, which keeps one copy.
    """
    pages = docs.select(
        "text", "source", struct("*").withField("text", lit("")).alias("document")
    )
    stripped = strip_boilerplate(pages, "source", count_copies=False)
    remaining = stripped.filter(
        (col("n_dropped_lines") == 0) | col("text").rlike(r"\S")
    )
    updated_doc = (
        col("document")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return remaining.select(updated_doc.alias("document")).select("document.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk with its ids and its position in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
