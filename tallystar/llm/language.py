"""Language identification: a linear softmax classifier over averaged hashed subword embeddings (Joulin et al. 2016)."""

from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    create_map,
    explode_outer,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    shiftrightunsigned,
    struct,
    substring,
    transform,
    xxhash64,
)

from tallystar.functions.names import alias_expressions
from tallystar.llm.frames import bind_once, index_range, with_struct_fields
from tallystar.llm.tasks import make_text_udf, slice_by_bytes
from tallystar.llm.words import MULTIPLIER, TokenizedTexts

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_BUCKET_BITS = 18
_MAX_SUBWORD_LENGTH = 4
_MAX_PASSAGE_BYTES = 160
_MIN_EXAMPLE_LENGTH = 4
_CHARACTERS_PER_BATCH = 1 << 17
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``max_passages`` limits the number of 160-byte passages collected to fit the model.

    ``precision`` is the target fraction of non-rejected predictions that are correct.
    """

    max_passages: int = 20_000
    dimensions: int = 16
    steps: int = 40_000
    learning_rate: float = 0.05
    precision: float = 0.99
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with length-dependent temperature scaling.

    Logits are divided by ``temperature[0] + temperature[1] / sqrt(characters)``, as short texts are less reliable.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    temperature: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5

    @cached_property
    def _projected(self) -> tuple[np.ndarray, np.ndarray]:
        """Pre-apply the output layer if that narrows the embedding table. This is safe as it commutes with averaging."""
        if len(self.languages) < len(self.output):
            return self.embeddings @ self.output, np.eye(len(self.languages))
        return self.embeddings, self.output

    def logits(self, tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logits and its length, counted in letters and end-of-word markers."""
        table, output = self._projected
        symbols, offsets = _encode_letters(tokens)
        sums = np.zeros((len(offsets) - 1, table.shape[1]))
        for text_idx, (text_start, text_end) in enumerate(
            zip(offsets[:-1], offsets[1:])
        ):
            for start in range(text_start, text_end, _CHARACTERS_PER_BATCH):
                stop = min(start + _CHARACTERS_PER_BATCH, text_end)
                buckets = _hash_subwords(symbols[start : text_end + 1], stop - start)
                sums[text_idx] += np.ones(len(buckets), np.float32) @ table.take(
                    buckets, axis=0
                )
        lengths = np.diff(offsets)
        return (
            sums @ output / np.maximum(_MAX_SUBWORD_LENGTH * lengths, 1)[:, None],
            lengths,
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language, its calibrated probability, and a low-confidence rejection flag."""
        rows = [(UNDETERMINED, 0.0, True)] * len(texts)
        if self.languages:
            logits, lengths = self.logits(TokenizedTexts(texts))
            probs = _calibrated_softmax(logits, lengths, self.temperature)
            for text_idx in np.flatnonzero(lengths):
                score = float(probs[text_idx].max())
                rows[text_idx] = (
                    self.languages[probs[text_idx].argmax()],
                    score,
                    score < self.threshold,
                )
        return pa.array(rows, _PREDICTION_TYPE)


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model to ``text`` and ``lang`` using a bounded sample of passages, balanced across languages.

    Rows with a null ``lang`` are ignored, and passages are deduplicated. One eighth of the texts is held out to
    calibrate the probabilities and the rejection threshold. Training is deterministic for the same input rows.
    """
    sample = _sample_passages(
        docs.select("text", "lang").filter(isnotnull("lang")), config
    ).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("passage", "ascending")])
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    passages = sample["passage"].combine_chunks()
    is_holdout = np.array(sample["aside"].to_pylist(), bool)
    # If all of a language's texts were held out for calibration, use them for training instead.
    is_holdout &= np.isin(labels, labels[~is_holdout])
    rng = np.random.default_rng(config.seed)
    model = _train_sgd(
        tuple(languages), passages.filter(~is_holdout), labels[~is_holdout], config, rng
    )
    return _calibrate(
        model, passages.filter(is_holdout), labels[is_holdout], config.precision, rng
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag for scores below the threshold.

    All subwords of the full text are used. If a text is null or has no letters, or the model has no languages, the
    prediction is ``und`` with score 0 and is rejected. Ties go to the language that sorts first. The model's size
    depends only on its settings and languages, and no shuffle is needed.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return_type = "struct<lang_pred: string, score: double, rejected: boolean>"
    return with_struct_fields(
        docs,
        make_text_udf(
            docs.sparkSession,
            lambda texts: broadcast_model.value.predict(texts),
            return_type,
        ),
    )


def _sample_passages(labelled_df: DataFrame, config: TrainingConfig) -> DataFrame:
    num_passages = ceil(octet_length("text") / _MAX_PASSAGE_BYTES).cast("int")
    totals = (
        labelled_df.groupBy("lang").agg(F.sum(num_passages)).take(MAX_LANGUAGES + 1)
    )
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    sample_rates = {
        lang: config.max_passages / len(totals) / total
        for lang, total in totals
        if total
    }
    rate_map = create_map(
        *[lit(x) for pair in sample_rates.items() for x in pair]
    ).cast("map<string, double>")

    def is_sampled(idx: Column) -> Column:
        uniform_hash = (
            shiftrightunsigned(xxhash64("content", idx, lit(config.seed)), 11) / 2**53
        )
        return uniform_hash < col("rate")

    def extract_sampled_passages(text: Column) -> Column:
        # Slicing by bytes avoids scanning a long text from the start, and at worst corrupts one character at each end.
        starts = transform(
            F.filter(index_range(num_passages), is_sampled),
            lambda idx: idx * _MAX_PASSAGE_BYTES + 1,
        )
        return transform(
            starts,
            lambda pos: make_valid_utf8(
                substring(text, pos, _MAX_PASSAGE_BYTES).cast("string")
            ),
        )

    # Emit these through a generator so they are computed once per text, not once per passage.
    per_text = struct(
        *alias_expressions(content=xxhash64("text"), rate=rate_map[col("lang")])
    )
    hashed_df = labelled_df.select("*", inline(array(per_text)))
    passages = bind_once(col("text").cast("binary"), extract_sampled_passages)
    return (
        hashed_df.select(
            "lang",
            (pmod("content", 8) == 0).alias("aside"),
            explode_outer(passages).alias("passage"),
        )
        .filter(col("passage").rlike(r"\p{L}"))
        .groupBy("lang", "passage")
        .agg(F.min("aside").alias("aside"))
        .orderBy(xxhash64("lang", "passage"))
        .limit(config.max_passages)
    )


def _encode_letters(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased letters, with runs delimited by single zeros, and the offset of each text's leading zero."""
    is_letter = np.strings.isalpha(tokens.characters.view("U1"))
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[0] = True
    positions = np.flatnonzero(keep_mask)
    return (tokens.folded * is_letter)[positions], np.searchsorted(
        positions, tokens.borders, side="right"
    ) - 1


def _hash_subwords(symbols: np.ndarray, count: int) -> np.ndarray:
    """Return the hash buckets of all subwords that start within the first ``count`` symbols."""
    padded = np.zeros(count + _MAX_SUBWORD_LENGTH, np.uint32)
    padded[: len(symbols)] = symbols[: len(padded)]
    hashes = np.empty((_MAX_SUBWORD_LENGTH, count), np.uint32)
    acc = np.uint32(1)
    for length in range(_MAX_SUBWORD_LENGTH):
        hashes[length] = acc = (acc + padded[length : length + count]) * np.uint32(
            MULTIPLIER >> 32
        )
    return (hashes >> (32 - _BUCKET_BITS)).ravel()


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _calibrated_softmax(
    logits: np.ndarray, lengths: np.ndarray, temperature: tuple[float, float]
) -> np.ndarray:
    return _softmax(
        logits
        / (temperature[0] + temperature[1] / np.sqrt(np.maximum(lengths, 1)))[:, None]
    )


def _sample_lengths(rng: np.random.Generator, count: int) -> np.ndarray:
    """Sample log-uniform lengths from one word to a full passage, so the model also sees short, hard examples."""
    return np.exp(
        rng.uniform(np.log(_MIN_EXAMPLE_LENGTH), np.log(2 * _MAX_PASSAGE_BYTES), count)
    ).astype(int)


def _train_sgd(
    languages: tuple[str, ...],
    passages: pa.Array,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> LanguageModel:
    """Minimize cross-entropy with SGD, one excerpt per step, decaying the learning rate linearly to zero.

    Embeddings are initialized to zero, so an unseen subword favours no language and only lowers the confidence.
    """
    embeddings = np.zeros((1 << _BUCKET_BITS, config.dimensions), np.float32)
    output = rng.normal(size=(config.dimensions, len(languages))).astype(np.float32)
    examples = []
    for rows in slice_by_bytes(passages):
        symbols, offsets = _encode_letters(TokenizedTexts(passages[rows]))
        examples += [
            symbols[text_start : text_end + 1]
            for text_start, text_end in zip(offsets[:-1], offsets[1:])
        ]
    steps = min(config.steps, 50 * len(examples))
    lr_schedule = np.linspace(
        config.learning_rate, 0, steps, endpoint=False, dtype=np.float32
    )
    for idx, length, lr in zip(
        rng.integers(max(len(examples), 1), size=steps),
        _sample_lengths(rng, steps),
        lr_schedule,
    ):
        start = rng.integers(max(len(examples[idx]) - length, 1))
        excerpt = examples[idx][start : start + length + 1]
        buckets, counts = np.unique(
            _hash_subwords(excerpt, max(len(excerpt) - 1, 1)), return_counts=True
        )
        frequencies = (counts / counts.sum()).astype(np.float32)
        rows = embeddings[buckets]
        hidden = frequencies @ rows
        error = _softmax(hidden @ output)
        error[labels[idx]] -= 1
        # Each embedding contributes little to the average, so it needs a higher learning rate than the output layer.
        embeddings[buckets] = rows - np.outer(
            frequencies, _MAX_PASSAGE_BYTES * lr * (output @ error) / len(output)
        )
        output -= lr * np.outer(hidden, error)
    return LanguageModel(languages, embeddings, output)


def _calibrate(
    model: LanguageModel,
    passages: pa.Array,
    labels: np.ndarray,
    precision: float,
    rng: np.random.Generator,
) -> LanguageModel:
    """Choose the maximum-likelihood temperature, then the lowest threshold that meets the target precision."""
    if not len(passages):
        return model
    excerpts = [
        passage[:length]
        for passage, length in zip(
            passages.to_pylist(), _sample_lengths(rng, len(passages))
        )
    ]
    logits, lengths = model.logits(TokenizedTexts(pa.array(excerpts)))

    def loss(temperature: tuple[float, float]) -> float:
        # Label smoothing keeps a perfectly classified sample from driving the temperature to zero.
        targets = np.eye(len(model.languages))[labels] * len(labels) + 1
        return -(
            targets * np.log(_calibrated_softmax(logits, lengths, temperature) + 1e-300)
        ).sum()

    temperature = min(
        product(
            np.geomspace(0.05, 4, 16).tolist(),
            [0.0, *np.geomspace(0.5, 16, 11).tolist()],
        ),
        key=loss,
    )
    probs = _calibrated_softmax(logits, lengths, temperature)
    order = np.argsort(-probs.max(axis=1), kind="stable")
    meets_target = np.cumsum(
        probs.argmax(axis=1)[order] == labels[order]
    ) >= precision * np.arange(1, len(order) + 1)
    min_threshold = (
        0.0
        if meets_target[-1]
        else probs.max(axis=1)[order][meets_target].min(initial=1.0)
    )
    return replace(
        model,
        temperature=temperature,
        threshold=max(float(min_threshold), model.threshold),
    )
