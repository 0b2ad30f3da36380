"""PII detection by pattern bootstrapping, using only built-in Spark functions.

Seeds are identifiers and credentials with a verifiable format, plus any known identifiers supplied by the caller.
The words around each identifier-like string form its context patterns, giving a bipartite graph of patterns and
distinct strings. A pattern is trusted once most of its strings are labeled as one kind. Its label and confidence then
propagate to its other strings, which provide evidence for more patterns. For example, "call me at" is learned from
international phone numbers and then detects local ones, which cannot be matched reliably by format alone.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    exists,
    explode,
    forall,
    format_string,
    inline,
    isnotnull,
    isnull,
    left,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
)

from tallystar.functions.names import any_of, alias_expressions
from tallystar.llm.frames import (
    ROW_KEY_COLUMNS,
    bind_once,
    count_at_most,
    index_range,
    build_row_key,
    prefix_sums,
    text_or_empty,
)
from tallystar.llm.stop_words import STOP_WORDS
from tallystar.operators.skew import lookup_join
from tallystar.scratch import materialize


@dataclass(frozen=True)
class IdentifierFormat:
    """A regex ``pattern`` for one ``kind`` of identifier, and a ``valid`` predicate that its matches must pass."""

    kind: str | None
    pattern: str
    valid: Callable[[Column], Column] = isnotnull


@dataclass(frozen=True)
class BootstrapConfig:
    """Configuration for pattern bootstrapping.

    A pattern's confidence is ``sum(string scores) / (string count + prior_strings)``. Scoring repeats until no new
    pattern is trusted or the optional ``max_iterations`` limit is reached.
    """

    min_confidence: float = 0.6
    prior_strings: float = 2.0
    max_iterations: int | None = None


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, pos: Column) -> Column:
        return (
            when(pos % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    reversed_digits = split(reverse(_extract_digits(value)), "").cast("array<int>")
    return (
        aggregate(
            transform(reversed_digits, weight_digit), lit(0), lambda acc, x: acc + x
        )
        % 10
        == 0
    )


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


# Possessive quantifiers and lookbehinds do not affect results. They keep matching linear and prevent stack overflows.
IDENTIFIER_FORMATS = (
    IdentifierFormat(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    IdentifierFormat(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets
    ),
    IdentifierFormat(
        "card",
        r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
        _passes_luhn,
    ),
    IdentifierFormat(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
)
# Match access keys with a known prefix, and values that contain a digit and are assigned to a credential name.
_KEY_PREFIXES = {"AKIA": 16, "ghp_": 36, "gho_": 36}
_PREFIXED_KEY = "|".join(
    f"{prefix}[A-Za-z0-9]{{{length}}}" for prefix, length in _KEY_PREFIXES.items()
)
_SECRET_PATTERN = (
    rf"(?<![A-Za-z0-9])(?:(?:{_PREFIXED_KEY})(?![A-Za-z0-9])"
    r"|(?=[A-Za-z+/_-]{0,127}+[0-9])"
    r"""(?<=(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?)[A-Za-z0-9+/_-]{8,}+)"""
)
SEED_FORMATS = (*IDENTIFIER_FORMATS, IdentifierFormat("secret", _SECRET_PATTERN))

# Candidate identifiers: grouped digits, colon-separated hex, obfuscated email addresses, or tokens with a digit or "@".
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}\p{N}._%+@-])(?:"
    r"\(?[0-9][0-9 ()./-]{5,28}[0-9]"
    r"|[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){3,7}+"
    r"|[A-Za-z0-9._-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9.-]{2,127}[A-Za-z]"
    r"|(?=[A-Za-z._%+-]{0,127}+[0-9@])[A-Za-z0-9@][A-Za-z0-9._%+@-]{4,126}[A-Za-z0-9]"
    r")(?![\p{L}\p{N}])"
)
# Except for prefixed keys, every seed and candidate contains at least one of these characters.
_PREFILTER_PATTERN = r"[0-9@(\[:]"
_CONTEXT_CHARACTERS = 64
_MENTIONS_SCHEMA = "array<struct<start: int, end: int, kind: string, string: bigint, patterns: array<string>>>"


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    known: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``: ``kind``, ``start``, ``end``, ``confidence`` and ``discovered``.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Seed spans come first, ordered by kind and
    then position, with confidence 1. Within a kind they are the leftmost non-overlapping matches, and a match that
    fails validation is not retried. Discovered spans follow in the same order, take the kind of their highest-scoring
    pattern and never overlap a seed. Null text has no spans. Duplicate rows or strings add no evidence because the
    graph holds distinct strings. The text is read once and never shuffled.

    ``known`` supplies additional seeds, such as customer numbers, by ``value`` and ``kind``, and may be any size.
    Candidates equal to a known value are reported as discovered spans with confidence 1. Rows with a null ``value`` or
    ``kind`` are ignored.
    """
    # The generated row IDs are nondeterministic, so materialize them before anything depends on them.
    doc_mentions = materialize(
        docs.select(
            "doc_id",
            *alias_expressions(
                mentions=_extract_mentions(), row=monotonically_increasing_id()
            ),
        )
    )
    contexts = _explode_contexts(doc_mentions)
    matches = lookup_join(
        _filter_candidates(contexts),
        _bootstrap_patterns(contexts, config, known),
        "pattern",
    )
    if known is not None:
        known_matches = lookup_join(
            _filter_candidates(doc_mentions.select("row", inline("mentions"))),
            _hash_known_identifiers(known),
            "string",
        )
        matches = matches.unionByName(
            known_matches.withColumn("confidence", lit(1.0)), allowMissingColumns=True
        )
    best_matches = matches.groupBy("row", "start", "end").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    span = _make_span(
        col("best.kind"),
        col("start"),
        col("end"),
        col("best.confidence"),
        discovered=True,
    )
    discovered_spans = best_matches.groupBy("row").agg(
        sort_array(collect_list(span)).alias("discoveries")
    )
    seed_spans = transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        lambda seed: _make_span(
            seed["kind"], seed["start"], seed["end"], lit(1.0), discovered=False
        ),
    )
    spans = concat(seed_spans, coalesce("discoveries", array()))
    return doc_mentions.join(discovered_spans, "row", "left").select(
        "doc_id", spans.alias("spans")
    )


def learn_trusted_patterns(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    known: DataFrame | None = None,
) -> DataFrame:
    """Return the context patterns that ``find_personal_data`` learns.

    The columns are ``pattern`` (with ``_`` as the identifier placeholder), ``kind`` and ``confidence``.
    """
    return _bootstrap_patterns(
        _explode_contexts(
            docs.select(*alias_expressions(mentions=_extract_mentions(), row=lit(0)))
        ),
        config,
        known,
    )


def mask_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    known: DataFrame | None = None,
) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with a placeholder like ``[EMAIL]``, and add ``n_spans``.

    Overlapping spans are merged under the first span's placeholder. Null text stays null, and every row is returned,
    including duplicate rows and IDs. The documents are shuffled once unless the spans are small enough to broadcast.
    """
    keyed_texts = docs.select(struct(*build_row_key()).alias("doc_id"), "text")
    detections = find_personal_data(keyed_texts, config, known).filter(
        size("spans") > 0
    )
    spans = materialize(
        detections.select("doc_id.*", "spans").dropDuplicates(ROW_KEY_COLUMNS)
    )
    keyed_docs = docs.select(*build_row_key(), struct("*").alias("row"))
    keyed_docs = keyed_docs.withColumn(
        "outline", col("row").dropFields("text").cast("string")
    )
    joined = lookup_join(
        keyed_docs, spans, ROW_KEY_COLUMNS, "left", spread_by="outline"
    )
    masked_text = when(isnull("spans"), col("row.text")).otherwise(
        _mask_spans(col("row.text"), col("spans"))
    )
    n_spans = coalesce(array_size("spans"), lit(0)).cast("long")
    masked_row = col("row").withField("text", masked_text).withField("n_spans", n_spans)
    return joined.select(masked_row.alias("row")).select("row.*")


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders.

    Starts and ends are sorted independently, so the unmasked text lies between each end and the next start.
    """

    def build_masked_text(inputs: Column) -> Column:
        characters = inputs["characters"]
        ends = inputs["ends"]

        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                transform(
                    index_range(end - start), lambda offset: characters[start + offset]
                ),
                "",
            )

        def render_gap_and_placeholder(span: Column, i: Column) -> Column:
            placeholder = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= ends[i],
                concat(slice_text(ends[i], span["start"]), placeholder),
            )

        tail = slice_text(element_at(ends, -1), size(characters))
        return concat(
            array_join(transform(inputs["spans"], render_gap_and_placeholder), ""), tail
        )

    sorted_spans = sort_array(
        transform(
            spans,
            lambda span: struct(
                *alias_expressions(start=span["start"], kind=span["kind"])
            ),
        )
    )
    ends = array_prepend(sort_array(spans["end"]), 0)
    return bind_once(
        struct(
            *alias_expressions(
                characters=split(text, ""), spans=sorted_spans, ends=ends
            )
        ),
        build_masked_text,
    )


def _make_span(
    kind: Column, start: Column, end: Column, confidence: Column, discovered: bool
) -> Column:
    return struct(
        *alias_expressions(
            kind=kind,
            start=start,
            end=end,
            confidence=confidence,
            discovered=lit(discovered),
        )
    )


def _explode_contexts(doc_mentions: DataFrame) -> DataFrame:
    return (
        doc_mentions.select("row", inline("mentions"))
        .withColumn("pattern", explode("patterns"))
        .drop("patterns")
    )


def _filter_candidates(mentions: DataFrame) -> DataFrame:
    return mentions.filter(isnull("kind")).drop("kind")


def _hash_known_identifiers(known: DataFrame) -> DataFrame:
    entities = known.select("value", "kind").dropna()
    return entities.select(
        xxhash64(col("value").cast("string")).alias("string"), "kind"
    ).distinct()


def _bootstrap_patterns(
    contexts: DataFrame, config: BootstrapConfig, known: DataFrame | None
) -> DataFrame:
    """Alternately score patterns from their strings and strings from their patterns until no new pattern is trusted."""
    labeled_edges = materialize(contexts.select("pattern", "string", "kind").distinct())
    validated_strings = labeled_edges.filter(isnotnull("kind")).select("string", "kind")
    seed_strings = (
        validated_strings
        if known is None
        else validated_strings.union(_hash_known_identifiers(known))
    )
    seeds = materialize(seed_strings.distinct().withColumn("belief", lit(1.0)))
    edges = labeled_edges.select("pattern", "string").distinct()
    n_strings = count("*")
    degrees = edges.groupBy("pattern").agg(
        *alias_expressions(strings=n_strings, weighed=n_strings + config.prior_strings)
    )
    # Prune early: most patterns have too few strings to reach min_confidence even if all of them were seeds.
    eligible_patterns = materialize(
        degrees.filter(col("strings") / col("weighed") >= config.min_confidence)
    )
    graph = materialize(lookup_join(edges, eligible_patterns, "pattern"))

    def select_trusted_patterns(string_scores: DataFrame) -> DataFrame:
        confidence = (F.sum("belief") / F.max("weighed")).alias("confidence")
        pattern_scores = (
            lookup_join(graph, string_scores, "string")
            .groupBy("pattern", "kind")
            .agg(confidence)
        )
        return materialize(
            pattern_scores.filter(col("confidence") >= config.min_confidence)
        )

    trusted_patterns = select_trusted_patterns(seeds)
    n_trusted = 0
    iterations = 1
    # This terminates: scores never decrease, so the trusted set only grows, and the graph is finite.
    while config.max_iterations is None or iterations < config.max_iterations:
        if n_trusted == (n_trusted := trusted_patterns.count()):
            break
        propagated_scores = lookup_join(graph, trusted_patterns, "pattern").select(
            "string", "kind", col("confidence").alias("belief")
        )
        string_scores = (
            seeds.unionByName(propagated_scores)
            .groupBy("string", "kind")
            .agg(F.max("belief").alias("belief"))
        )
        trusted_patterns = select_trusted_patterns(string_scores)
        iterations = iterations + 1
    return trusted_patterns


def _extract_mentions() -> Column:
    """Extract seed mentions, followed by the candidates that overlap no seed. Candidates have a null ``kind``."""
    text = text_or_empty()

    def append_candidates(seeds: Column) -> Column:
        def find_non_overlapping(seed_bounds: Column) -> Column:
            return F.filter(
                _find_valid_matches(text, IdentifierFormat(None, _CANDIDATE_PATTERN)),
                lambda match: count_at_most(seed_bounds["starts"], match["end"] - 1)
                == count_at_most(seed_bounds["ends"], match["start"]),
            )

        seed_bounds = struct(
            *alias_expressions(
                starts=sort_array(seeds["start"]), ends=sort_array(seeds["end"])
            )
        )
        return concat(seeds, bind_once(seed_bounds, find_non_overlapping))

    mentions = bind_once(
        concat(
            *[_find_valid_matches(text, seed_format) for seed_format in SEED_FORMATS]
        ),
        append_candidates,
    )
    passes_prefilter = any_of(
        [text.rlike(_PREFILTER_PATTERN), *map(text.contains, _KEY_PREFIXES)]
    )
    return when(passes_prefilter, mentions).otherwise(array().cast(_MENTIONS_SCHEMA))


def _find_valid_matches(text: Column, id_format: IdentifierFormat) -> Column:
    """Return the valid matches, with offsets computed from the lengths of the matches and the gaps between them."""

    def locate_matches(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def build_mention(end: Column, i: Column) -> Column:
            span_fields = alias_expressions(
                start=end - F.length(values[i]),
                end=end,
                kind=lit(id_format.kind).cast("string"),
            )
            context_fields = alias_expressions(
                string=xxhash64(values[i]),
                patterns=_extract_context_patterns(gaps[i], gaps[i + 1]),
            )
            return when(
                id_format.valid(values[i]), struct(*span_fields, *context_fields)
            )

        ends = prefix_sums(
            transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
        )
        return array_compact(transform(ends, build_mention))

    def with_gaps(values: Column) -> Column:
        return struct(
            *alias_expressions(
                values=values,
                gaps=when(size(values) > 0, split(text, id_format.pattern)),
            )
        )

    return bind_once(
        bind_once(regexp_extract_all(text, lit(id_format.pattern), 0), with_gaps),
        locate_matches,
    )


def _extract_context_patterns(text_before: Column, text_after: Column) -> Column:
    """Build patterns from the one, two and three words before a match and the two words after it.

    Only words on the same line are used, and patterns made up entirely of stop words are dropped.
    """

    def extract_words(context: Column) -> Column:
        return regexp_extract_all(lower(context), lit(r"\p{L}+"), 0)

    def has_content_word(context: Column) -> Column:
        return exists(context, lambda word: ~word.isin([*sorted(STOP_WORDS), "_"]))

    max_chars = lit(_CONTEXT_CHARACTERS)
    left_words = extract_words(substring_index(right(text_before, max_chars), "\n", -1))
    right_words = extract_words(substring_index(left(text_after, max_chars), "\n", 1))
    left_contexts = bind_once(
        left_words,
        lambda words: array(
            *[array_append(F.slice(words, -n, n), "_") for n in (1, 2, 3)]
        ),
    )
    contexts = array_append(
        left_contexts, array_prepend(F.slice(right_words, 1, 2), "_")
    )
    return transform(
        F.filter(contexts, has_content_word), lambda context: array_join(context, " ")
    )
