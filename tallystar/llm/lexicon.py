"""Classify tokens for the toxicity grammar and learn additional insults from labelled texts."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline_outer

from tallystar.functions.names import alias_expressions
from tallystar.llm.grammar import TokenKind
from tallystar.llm.tasks import make_text_udf, run_starts
from tallystar.llm.words import TokenizedTexts

# Common English, German, French and Spanish words by token kind. "t" comes from tokenizing "n't", and a
# trailing * matches any suffix. Community-specific insults are omitted and learned from data instead.
SEED_WORDS = {
    TokenKind.INSULT: "idiot* moron* stupid imbecile* asshole* bastard* scumbag* dumbass cretin* "
    "dummkopf trottel arschloch connard* crétin* abruti* imbécil* estúpid* gilipollas",
    TokenKind.THREAT: "kill murder stab strangle shoot hurt töte töten umbringen tuer tuerai matar mataré",
    TokenKind.TARGET: "you your yours yourself yourselves du dich dir euch tu toi te vous ti eres usted",
    TokenKind.NEGATION: "not no never nobody t nicht kein keine nie pas jamais aucun nunca ningún",
    TokenKind.REPORTING: "said says wrote called calling told shouted quoted sagte nannte schrieb dit traité dijo llamó",
    TokenKind.PAUSE: "but however aber sondern mais pero sino",
}
_PUNCTUATION = {
    TokenKind.PAUSE: ".!?;",
    TokenKind.QUOTE: '"“”„«»',
    TokenKind.BREAK: "\n",
}

MAX_CANDIDATES = 50_000
_STEM_LENGTHS = range(3, 9)
# A term needs one occurrence per this many words for full weight, which discounts incidental matches in long texts.
_WORDS_PER_OCCURRENCE = 300
# Repeated use is stronger evidence, but the count is capped so that no single text dominates.
_MIN_INFORMATIVE_OCCURRENCES = 3
# Smoothing prior: score each term as if it also had this many occurrences in non-toxic texts.
_PRIOR_OCCURRENCES = 6
_MIN_PRECISION = 0.4
_MIN_VOTES = 2


class _Terms:
    """Matches whole words and stems (written with a trailing ``*``) against tokenized texts."""

    def __init__(self, hashes: Iterable[int], stem_lengths: Iterable[int]):
        self._hashes, self._numbers = np.unique(
            np.array(list(hashes), np.int64), return_index=True
        )
        self._stem_lengths = sorted(set(stem_lengths))

    @classmethod
    def spelled(cls, terms: list[str]) -> "_Terms":
        lengths = [len(term) - 1 if term.endswith("*") else 0 for term in terms]
        hashes = [
            next(_term_hashes(TokenizedTexts(pa.array([term])), [length]))[2][0]
            for term, length in zip(terms, lengths)
        ]
        return cls(hashes, lengths)

    def find(
        self, tokens: TokenizedTexts
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (stem length, matching word positions, term indices), longest stems first and whole words last."""
        for length, positions, hashes in _term_hashes(
            tokens, reversed(self._stem_lengths)
        ):
            lookup_idxs = np.minimum(
                np.searchsorted(self._hashes, hashes), len(self._hashes) - 1
            )
            is_match = self._hashes[lookup_idxs] == hashes
            yield length, positions[is_match], self._numbers[lookup_idxs[is_match]]


def _term_hashes(
    tokens: TokenizedTexts, stem_lengths: Iterable[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, word positions, stem hashes) for words with a stem of each length. Zero means the whole word."""
    for length in stem_lengths:
        positions, hashes = (
            tokens.stem_hashes(length)
            if length
            else (np.arange(len(tokens.starts)), tokens.hashes())
        )
        yield length, positions, hashes.view(np.int64)


class Lexicon:
    """``SEED_WORDS`` plus additional ``insults``, each a word or a stem with a trailing ``*``."""

    def __init__(self, insults: Iterable[str] = ()):
        self.insults = sorted(insults)
        kinds = dict.fromkeys(self.insults, TokenKind.INSULT)
        kinds |= {
            term: kind for kind, terms in SEED_WORDS.items() for term in terms.split()
        }
        self._terms = _Terms.spelled(list(kinds))
        self._kinds = np.array(list(kinds.values()), np.int8)
        self._marks = np.full(
            max(map(ord, "".join(_PUNCTUATION.values()))) + 2, -1, np.int8
        )
        for kind, chars in _PUNCTUATION.items():
            self._marks[[ord(char) for char in chars]] = kind

    def classify(self, tokens: TokenizedTexts) -> list[np.ndarray]:
        """Encode each text as a sequence of token kinds that ends in ``BREAK``."""
        kinds = self._marks.take(tokens.characters, mode="clip")
        kinds[tokens.starts] = TokenKind.OTHER
        for _, positions, term_idxs in self._terms.find(tokens):
            kinds[tokens.starts[positions]] = self._kinds[term_idxs]
        positions = np.flatnonzero(kinds >= 0)
        return np.split(
            kinds[positions], np.searchsorted(positions, tokens.borders, side="right")
        )[1:-1]


def learn_insults(labelled_df: DataFrame) -> list[str]:
    """Return the words and stems that best predict a positive ``toxic`` label (1 or 0).

    Terms are ranked by precision: the fraction of texts containing them that are toxic. Any rare word in a toxic text
    can rank highly by chance, so each toxic text then votes only for its top term, and a term needs multiple votes.
    """
    spark = labelled_df.sparkSession
    terms = make_text_udf(
        spark,
        _extract_term_presence,
        "array<struct<term: bigint, presence: float, specificity: tinyint>>",
    )
    precision = F.sum(col("presence") * col("toxic")) / (
        F.sum("presence") + _PRIOR_OCCURRENCES
    )
    ranked_df = (
        labelled_df.select("toxic", inline_outer(terms))
        .groupBy("term", "specificity")
        .agg(*alias_expressions(precision=F.round(precision, 6)))
        .filter(col("precision") >= _MIN_PRECISION)
        .orderBy(desc("precision"), desc("specificity"), "term")
    )
    candidates = [row["term"] for row in ranked_df.take(MAX_CANDIDATES)]
    if not candidates:
        return []
    best_term = make_text_udf(
        spark,
        partial(_select_best_terms, ranked=_Terms(candidates, [0, *_STEM_LENGTHS])),
        "string",
    )
    votes_df = (
        labelled_df.filter(col("toxic") == 1)
        .select(best_term.alias("term"))
        .groupBy("term")
        .count()
    )
    return sorted(
        term
        for term, _ in votes_df.filter(col("count") >= _MIN_VOTES).collect()
        if term
    )


def _extract_term_presence(texts: pa.Array) -> pa.Array:
    tokens = TokenizedTexts(texts)
    lengths, positions, hashes = zip(*_term_hashes(tokens, [0, *_STEM_LENGTHS]))
    specificity = np.repeat(
        [length or _STEM_LENGTHS.stop for length in lengths], list(map(len, positions))
    )
    text_idxs = tokens.text_of(np.concatenate(positions))
    terms = np.concatenate(hashes)
    order = np.lexsort((terms, text_idxs))
    group_starts = run_starts(text_idxs[order], terms[order])
    counts = np.diff(group_starts, append=len(order))
    unique_idxs = order[group_starts]
    density = np.minimum(
        1,
        counts * _WORDS_PER_OCCURRENCE / np.diff(tokens.firsts)[text_idxs[unique_idxs]],
    )
    presence = density * np.minimum(counts, _MIN_INFORMATIVE_OCCURRENCES)
    fields = [
        terms[unique_idxs],
        presence.astype(np.float32),
        specificity[unique_idxs].astype(np.int8),
    ]
    offsets = np.searchsorted(text_idxs[unique_idxs], np.arange(len(texts) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["term", "presence", "specificity"])
    )


def _select_best_terms(texts: pa.Array, ranked: _Terms) -> pa.Array:
    tokens = TokenizedTexts(texts)
    lengths, positions, ranks = zip(*ranked.find(tokens))
    lengths = np.repeat(lengths, list(map(len, positions)))
    positions = np.concatenate(positions)
    ranks = np.concatenate(ranks)
    text_idxs = tokens.text_of(positions)
    order = np.lexsort((ranks, text_idxs))
    best_terms = [None] * len(texts)
    for match_idx in order[run_starts(text_idxs[order])]:
        (word,) = tokens.spelled(positions[match_idx], positions[match_idx] + 1)
        best_terms[text_idxs[match_idx]] = (
            f"{word[: lengths[match_idx]]}*" if lengths[match_idx] else word
        )
    return pa.array(best_terms, pa.string())
