"""Toxicity scoring based on clauses matched by a weighted finite-state grammar."""

from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    greatest,
    isnotnull,
    lit,
    log1p,
    struct,
    xxhash64,
)

from tallystar.functions.names import alias_expressions
from tallystar.llm.frames import bind_once, with_struct_fields
from tallystar.llm.grammar import TokenKind, clause_weights
from tallystar.llm.lexicon import Lexicon, learn_insults
from tallystar.llm.tasks import make_text_udf
from tallystar.llm.words import TokenizedTexts
from tallystar.scratch import materialize

MAX_EXAMPLES = 8000

# Defaults without labels: one direct insult makes a short text toxic, but a negated or quoted insult does not.
_PRIOR_COEFFICIENTS = (-4.5, 4.0, 1.0, 1.5)
_PRIOR_STRENGTH = 1.0
_NEWTON_STEPS = 100
_EVIDENCE_TYPE = pa.struct(
    {
        "n_clauses": pa.int64(),
        "weight": pa.float64(),
        "worst": pa.float64(),
        "n_words": pa.int64(),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """The grammar's lexicon and the logistic regression coefficients that map clause weights to a probability."""

    lexicon: Lexicon = field(default_factory=Lexicon)
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Learn additional insults and calibrate the score from ``labels`` (``doc_id``, ``toxic`` as 1 or 0).

    Training uses the distinct texts of at most ``max_examples`` labelled ids, sampled by hash. This bounds both the
    broadcast ids and the four-feature rows collected to the driver for the final fit. Null ids and other label values
    are ignored, and a text with conflicting labels counts as toxic. Returns the default model if there are no labels.
    """
    valid_labels = labels.filter(isnotnull("doc_id") & col("toxic").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = materialize(labelled.groupBy("text").agg(F.max("toxic").alias("toxic")))

    lexicon = Lexicon(learn_insults(examples))
    with_evidence = examples.select(
        *alias_expressions(
            draw=xxhash64("text"), evidence=_extract_evidence(examples, lexicon)
        ),
        "toxic"
    )
    sample = (
        with_evidence.select("draw", "toxic", *_build_features(col("evidence")))
        .orderBy("draw")
        .take(max_examples)
    )
    training_data = np.array([row[1:] for row in sample], float).reshape(
        -1, 1 + len(_PRIOR_COEFFICIENTS)
    )
    return ToxicityModel(
        lexicon, _fit_logistic_regression(training_data[:, 1:], training_data[:, 0])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel | None = None) -> DataFrame:
    """Add ``score`` (the probability that the text is toxic) and ``n_clauses`` (the number of matched clauses).

    The score depends only on the text: the total weight of its abusive clauses, that weight per word, and the maximum
    clause weight. Null or empty text scores the same as any text with no abusive clauses. No shuffle is required.
    """
    model = model or ToxicityModel()

    def compute_score(evidence: Column) -> Column:
        logit = sum(
            feature * weight
            for feature, weight in zip(
                _build_features(evidence), model.coefficients, strict=True
            )
        )
        return struct(
            *alias_expressions(
                score=1 / (1 + exp(-logit)), n_clauses=evidence["n_clauses"]
            )
        )

    return with_struct_fields(
        docs, bind_once(_extract_evidence(docs, model.lexicon), compute_score)
    )


def _extract_evidence(docs: DataFrame, lexicon: Lexicon) -> Column:
    return_type = (
        "struct<n_clauses: bigint, weight: double, worst: double, n_words: bigint>"
    )
    return make_text_udf(
        docs.sparkSession, partial(_match_clauses, lexicon=lexicon), return_type
    )


def _match_clauses(texts: pa.Array, lexicon: Lexicon) -> pa.Array:
    tokenized, rows = TokenizedTexts(texts), []
    for token_kinds, n_words in zip(
        lexicon.classify(tokenized), np.diff(tokenized.firsts).tolist()
    ):
        symbols = token_kinds.tobytes()
        # Skip texts with no insult or threat token, since every weighted path in the grammar requires one.
        weights = (
            clause_weights(symbols)
            if TokenKind.INSULT in symbols or TokenKind.THREAT in symbols
            else []
        )
        rows.append((len(weights), sum(weights), max(weights, default=0.0), n_words))
    return pa.array(rows, _EVIDENCE_TYPE)


def _build_features(evidence: Column) -> list[Column]:
    weight_per_100_words = (
        100 * evidence["weight"] / greatest(evidence["n_words"], lit(10))
    )
    return [
        lit(1.0),
        log1p(evidence["weight"]),
        log1p(weight_per_100_words),
        evidence["worst"],
    ]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit coefficients by Newton's method with a clipped step size and L2 regularization toward the prior."""
    prior = np.array(_PRIOR_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (probabilities - labels) + _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, 2 * np.linalg.norm(step))
    return tuple(coefficients.tolist())
