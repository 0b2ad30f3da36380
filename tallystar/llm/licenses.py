"""License detection with a positional inverted index of rare words, using only built-in Spark functions.

A template matches when the words found near their expected positions cover a minimum fraction of its total IDF. Every
match must include at least one of the template's rarest words, so only those are indexed, and a document without any
costs one set lookup per word. A posting maps an index hit to a candidate start position for its template. Each
candidate is verified by comparing the remaining words by relative position and checking required and forbidden phrases.
"""

import json
import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    concat,
    exists,
    explode_outer,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tallystar.functions.names import alias_expressions, string_array_literal
from tallystar.llm.frames import bind_once, text_or_empty, with_struct_fields
from tallystar.llm.license_templates import TEMPLATES, LicenseTemplate

MIN_COVERAGE = 0.7

# Java matches this character class many times faster than a negated class of ASCII separators.
_WORD_PATTERN = "[0-9a-z\x80-\U0010ffff]+"
# Allow one position of slack per this many template words, so short license names must match exactly.
_WORDS_PER_SLACK = 5
# Alignments are encoded as template_id * _STRIDE + start so that Spark can deduplicate and sort them cheaply.
_STRIDE = 1 << 32
_CATALOGUE_ENTRY_SCHEMA = (
    "struct<label: string, wording: string, words: array<string>, weights: array<double>, slack: int,"
    " required: array<string>, forbidden: array<string>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add ``n_words`` and license ``matches``, each with ``label``, ``wording``, ``start`` and ``coverage``.

    Text is lowercased (ASCII only) and split on non-alphanumeric ASCII characters. ``start`` is a zero-based word
    offset, and ``coverage`` is the matched fraction of the template's IDF. Matches are ordered by template, then
    position, and may overlap. Null text has no words and no matches. The corpus is scanned twice: once to compute the
    document frequency of each template word and once to match. Only the frequency counts are shuffled.
    """
    if (
        not 0 < min_coverage <= 1
        or not templates
        or not all(_tokenize(template.wording) for template in templates)
    ):
        raise ValueError(
            "the coverage must be above 0 and at most 1, and every template needs words"
        )
    idf = _compute_idf(docs, templates)
    entries = [_build_catalogue_entry(template, idf) for template in templates]
    postings = _build_postings(entries, min_coverage)
    catalogue = _constant(entries, f"array<{_CATALOGUE_ENTRY_SCHEMA}>")
    index = _constant(postings, "map<string, array<bigint>>")

    def scan_words(words: Column) -> Column:
        def lookup_alignments(word: Column, pos: Column) -> Column:
            return when(
                word.isin(list(postings)),
                transform(index[word], lambda posting: posting + pos),
            )

        alignments = sort_array(
            array_distinct(flatten(array_compact(transform(words, lookup_alignments))))
        )
        candidates = transform(
            alignments, lambda alignment: _verify_alignment(words, catalogue, alignment)
        )
        matches = F.filter(candidates, lambda match: match["coverage"] >= min_coverage)
        return struct(
            *alias_expressions(
                n_words=size(words).cast("long"),
                matches=bind_once(matches, _deduplicate_matches),
            )
        )

    return with_struct_fields(docs, bind_once(_words(), scan_words))


def _words() -> Column:
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _constant(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _compute_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[str, float]:
    """Compute each template word's IDF over all documents and templates. Collects one count per word to the driver."""
    doc_freqs = Counter(
        word for template in templates for word in set(_tokenize(template.wording))
    )
    # Append an empty-string sentinel to every document so that its count gives the number of documents.
    doc_terms = array_append(
        array_intersect(_words(), string_array_literal(doc_freqs)), ""
    )
    doc_freqs.update(
        dict(
            docs.select(explode_outer(doc_terms).alias("word"))
            .groupBy("word")
            .count()
            .collect()
        )
    )
    n_docs = doc_freqs.pop("", 0) + len(templates)
    return {word: math.log1p(n_docs / count) for word, count in doc_freqs.items()}


def _build_catalogue_entry(template: LicenseTemplate, idf: dict[str, float]) -> dict:
    words = _tokenize(template.wording)
    return {
        "label": template.label,
        "wording": template.wording,
        "words": words,
        "weights": [idf[word] for word in words],
        "slack": len(words) // _WORDS_PER_SLACK,
        "required": [
            f" {' '.join(_tokenize(phrase))} "
            for phrase in template.required or [template.wording]
        ],
        "forbidden": [
            f" {' '.join(_tokenize(phrase))} " for phrase in template.forbidden
        ],
    }


def _build_postings(entries: list[dict], min_coverage: float) -> dict[str, list[int]]:
    """Index each template's words, rarest first, until the remaining words cannot reach ``min_coverage``.

    Each posting is the encoded alignment for a hit at position 0.
    """
    postings = defaultdict(list)
    for template_id, entry in enumerate(entries):
        weights = entry["weights"]
        rarest_first = sorted(
            range(len(weights)), key=weights.__getitem__, reverse=True
        )
        for rank, pos in enumerate(rarest_first):
            if math.fsum(
                weights[i] for i in rarest_first[rank:]
            ) >= min_coverage * math.fsum(weights):
                postings[entry["words"][pos]].append(template_id * _STRIDE - pos)
    return postings


def _verify_alignment(words: Column, catalogue: Column, alignment: Column) -> Column:
    """Score the candidate match at an alignment. Coverage is null if a required or forbidden phrase check fails."""
    template_id = shiftright(alignment + _STRIDE // 2, _STRIDE.bit_length() - 1)
    template = catalogue[template_id.cast("int")]
    start = (alignment - template_id * _STRIDE).cast("int")
    slack = template["slack"]

    def score_word(word: Column, pos: Column) -> Column:
        is_within_slack = exists(
            sequence(-slack, slack),
            lambda shift: get(words, start + pos + shift) == word,
        )
        return when(is_within_slack, template["weights"][pos]).otherwise(0.0)

    def contains_phrase(phrase: Column, lookahead_words: int) -> Column:
        positions = sequence(
            start - slack, start + size(template["words"]) - 1 + slack + lookahead_words
        )
        passage = array_join(transform(positions, lambda pos: get(words, pos)), " ")
        return concat(lit(" "), passage, lit(" ")).contains(phrase)

    def sum_weights(weights: Column) -> Column:
        return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)

    has_required = forall(
        template["required"], lambda phrase: contains_phrase(phrase, lookahead_words=0)
    )
    has_forbidden = exists(
        template["forbidden"], lambda phrase: contains_phrase(phrase, lookahead_words=1)
    )
    coverage = sum_weights(transform(template["words"], score_word)) / sum_weights(
        template["weights"]
    )
    return struct(
        *alias_expressions(
            label=template["label"],
            wording=template["wording"],
            start=greatest(start, lit(0)),
        ),
        *alias_expressions(
            coverage=when(has_required & ~has_forbidden, coverage), slack=slack
        ),
    )


def _deduplicate_matches(matches: Column) -> Column:
    """Keep the first of a template's nearby matches, since an edited notice can align at several positions."""

    def is_first(match: Column, i: Column) -> Column:
        previous = get(matches, i - 1)
        same_template = (previous["wording"] == match["wording"]) & (
            previous["label"] == match["label"]
        )
        return (
            (i == 0)
            | ~same_template
            | (match["start"] - previous["start"] > 2 * match["slack"])
        )

    return transform(
        F.filter(matches, is_first), lambda match: match.dropFields("slack")
    )
