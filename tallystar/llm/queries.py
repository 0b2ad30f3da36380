"""Corpus jobs with their production settings. Each job reads full tables from a directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from tallystar.functions.names import any_of, alias_expressions
from tallystar.llm import (
    decontamination,
    language,
    licenses,
    lines,
    packing,
    pii,
    quality,
    simhash,
    substrings,
    toxicity,
)
from tallystar.llm.license_templates import FAMILY_TEMPLATES

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1
# Documents can be split at any token, so a sequence never has more unused positions than this.
MAX_GAP = 8
TOXIC_FROM = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` Parquet table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 25% of ids held out from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk with its token ids and their checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    chunks = packing.pack_examples(docs, path, END_ID, max_gap=MAX_GAP)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its connected component of near duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_documents(read_table(spark, sf_dir, "documents")).drop("ids")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts, whether it is too short or repetitive, and whether it passes all prose rules."""
    assessed = quality.assess(read_table(spark, sf_dir, "documents"))
    base_failed = any_of(rule.broken(assessed) for rule in quality.BASE_RULES).alias(
        "base_failed"
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = array_join("broken_rules", ",").alias("broken_rules")
    return assessed.select("doc_id", *count_columns, base_failed, "kept", failed_rules)


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's MIT, Apache or GPL family match positions, all detected licenses and highest coverage."""

    def format_labels(matches_column: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_column}.label")), ",")

    scanned = licenses.scan_licenses(read_table(spark, sf_dir, "documents"))
    family_matches = F.filter(
        "matches",
        lambda match: match["wording"].isin(
            [template.wording for template in FAMILY_TEMPLATES]
        ),
    )
    starts = col("families.start").cast("array<bigint>")
    return scanned.withColumn("families", family_matches).select(
        "doc_id",
        "n_words",
        *alias_expressions(
            n_base=size(starts).cast("long"),
            first_word=array_min(starts),
            last_word=array_max(starts),
        ),
        *alias_expressions(
            base_labels=format_labels("families"), labels=format_labels("matches")
        ),
        *alias_expressions(score=coalesce(array_max("matches.coverage"), lit(0.0))),
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how many bytes of each document are in duplicated 200-byte substrings, and a SHA-256 of the rest."""
    return substrings.remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        *alias_expressions(
            n_removed=col("n_bytes") - octet_length("kept"),
            n_spans=size("removed").cast("long"),
        ),
        *alias_expressions(kept_sha256=sha2("kept", 256)),
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's validated identifiers by kind and list all spans, including secrets.

    Discovered spans are labelled ``<kind>_like``.
    """

    def format_span(span: Column) -> Column:
        kind = concat(span["kind"], when(span["discovered"], "_like").otherwise(""))
        return concat_ws(":", kind, span["start"], span["end"])

    def format_spans(spans_column: str) -> Column:
        return array_join(transform(spans_column, format_span), ",")

    def count_identifiers(kind: str) -> Column:
        return (
            size(F.filter("seeds", lambda seed: seed["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detections = pii.find_personal_data(read_table(spark, sf_dir, "documents"))
    kinds = [identifier.kind for identifier in pii.IDENTIFIER_FORMATS]
    validated_spans = F.filter(
        "spans", lambda span: ~span["discovered"] & span["kind"].isin(kinds)
    )
    return detections.withColumn("seeds", validated_spans).select(
        "doc_id",
        *map(count_identifiers, kinds),
        *alias_expressions(
            base_sha256=sha2(format_spans("seeds"), 256), spans=format_spans("spans")
        ),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and highest similarity."""
    matches = decontamination.find_leaks(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return matches.select(
        "doc_id",
        *alias_expressions(
            contaminated=size("leaks") > 0, n_items=size("leaks").cast("long")
        ),
        *alias_expressions(
            items=array_join(col("leaks.item_id").cast("array<string>"), ",")
        ),
        *alias_expressions(
            similarity=coalesce(array_max("leaks.similarity"), lit(0.0))
        ),
    )


def texts_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from each document and count the lines removed."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return lines.strip_boilerplate(docs, "source").select(
        "doc_id", "source", "n_lines", "n_dropped_lines", "text"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on the labels that are not held out."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out())
    )
    predicted = (col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, "n_clauses"
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )
