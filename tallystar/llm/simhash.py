"""Near-duplicate detection using SimHash fingerprints, a trie self-join and connected components."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from tallystar.functions.names import columns, alias_expressions
from tallystar.llm.components import connected_components
from tallystar.llm.frames import ROW_KEY_COLUMNS, build_row_key
from tallystar.llm.tasks import concatenated_ranges, make_text_udf
from tallystar.llm.trie_join import link_similar_fingerprints
from tallystar.operators.skew import lookup_join
from tallystar.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Texts are ASCII-lowercased and split on ASCII whitespace. A fingerprint bit is set if it is set in more than half
    of the XXH64 hashes of the text's shingles, including duplicates. A text shorter than a shingle counts as one
    shingle, and a text with no words has fingerprint zero. Two fingerprints are connected if their Hamming distance
    is at most ``max_distance``.

    Rows are connected only by fingerprint, never by a shared id. ``component_id`` is null only if every id in the
    component is null. Exact duplicates share a fingerprint, so any number of them is a single node in the join.
    """
    members = _fingerprint_documents(docs, shingle_words)
    nodes = materialize(_cluster_fingerprints(members, max_distance))
    components = nodes.groupBy("root").agg(
        *alias_expressions(component_id=F.min("first.doc_id"), size=F.sum("size"))
    )
    duplicate_nodes = lookup_join(
        nodes, materialize(components.filter(col("size") > 1).drop("size")), "root"
    )
    labelled = lookup_join(
        members,
        materialize(duplicate_nodes.select("fingerprint", "component_id")),
        "fingerprint",
        "left",
    )
    component_id = coalesce("component_id", "member.doc_id").alias("component_id")
    return labelled.select("member.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, choosing the smallest id.

    Null ids sort last, and ties on id are broken by row content.
    """
    components = _cluster_fingerprints(
        _fingerprint_documents(docs, shingle_words), max_distance
    ).groupBy("root")
    canonical_keys = (
        components.agg(F.min("first").alias("leader"))
        .select("leader.*")
        .select(*ROW_KEY_COLUMNS)
    )
    other_columns = struct(
        *columns([name for name in docs.columns if name != "text"])
    ).cast("string")
    keyed_rows = docs.select(
        *build_row_key(),
        *alias_expressions(row=struct("*"), tie=xxhash64(other_columns))
    )
    # Spark also applies this window limit before the shuffle, and the join reuses the window's partitioning.
    row_number = F.row_number().over(
        Window.partitionBy(*ROW_KEY_COLUMNS).orderBy("tie")
    )
    deduplicated = keyed_rows.withColumn("place", row_number).filter(col("place") == 1)
    return deduplicated.join(canonical_keys, ROW_KEY_COLUMNS, "left_semi").select(
        "row.*"
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``fingerprint`` and a ``member`` struct that identifies the row and sorts by id."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint = make_text_udf(
        docs.sparkSession,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
    )
    member = struct(isnull("doc_id").alias("unnamed"), "doc_id", *build_row_key())
    return materialize(
        docs.select(*alias_expressions(member=member, fingerprint=fingerprint))
    )


def _cluster_fingerprints(members: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` member, row count (``size``) and component ``root``."""
    nodes = materialize(
        members.groupBy("fingerprint").agg(
            *alias_expressions(first=F.min("member"), size=count("*"))
        )
    )
    roots = connected_components(
        link_similar_fingerprints(nodes.select("fingerprint"), max_distance)
    )
    nodes_with_roots = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return nodes_with_roots.withColumn("root", coalesce("root", "fingerprint"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    # On bytes, lower() and split() only recognize ASCII letters and whitespace.
    tokenized = [text.lower().split() for text in texts.to_pylist()]
    joined = b"".join(b" ".join(words) + b" " for words in tokenized if words)
    word_starts = np.append(
        0, np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" ")) + 1
    )
    n_words = np.array([len(words) for words in tokenized], np.int64)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    first_words = concatenated_ranges(np.cumsum(n_words) - n_words, n_shingles)
    spans = zip(
        word_starts[first_words].tolist(),
        (word_starts[first_words + np.repeat(widths, n_shingles)] - 1).tolist(),
    )
    hashes = np.array(
        [xxh64_intdigest(joined[start:end], _SEED) for start, end in spans], np.uint64
    )

    fingerprints = np.zeros(len(tokenized), np.uint64)
    has_shingles = n_shingles > 0
    offsets = (np.cumsum(n_shingles) - n_shingles)[has_shingles]
    for bit in range(64):
        majority = (
            2 * np.add.reduceat((hashes >> bit) & 1, offsets) > n_shingles[has_shingles]
        )
        fingerprints[has_shingles] |= majority.astype(np.uint64) << bit
    return pa.array(fingerprints.view(np.int64))
