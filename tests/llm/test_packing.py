"""Tests that sequence packing preserves the tokenizer's ids and respects all sequence limits."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, reflect
from tokenizers import Tokenizer

from tallystar.llm import queries
from tallystar.llm.packing import SequenceLimits, assemble_sequences, pack_examples
from tallystar.llm.tokens import Encoder
from tallystar.scratch import materialize
from tests.llm.corpora import generate_text, read_rows


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(
    texts: list[str | None], name: str = queries.TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assemble_contiguous_sequences(pieces: list) -> list[list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    return list(sequences.values())


def test_every_token_is_packed_exactly_once(spark, corpus):
    rows = read_rows(corpus, "documents", "doc_id", "text")
    encoded_docs = defaultdict(list)
    for (doc_id, _), ids in zip(rows, encode_texts([text for _, text in rows])):
        encoded_docs[doc_id, len(ids) + 1].append(np.array([*ids, 1], "<u4"))
    pieces = queries.packed_sequences(spark, corpus).collect()
    position_counts = Counter()
    for piece in pieces:
        key, end = (piece.doc_id, piece.doc_tokens), piece.start + piece.length
        assert piece.ids_crc32 in [
            zlib.crc32(ids[piece.start : end].tobytes()) for ids in encoded_docs[key]
        ]
        position_counts.update((key, position) for position in range(piece.start, end))
    assert position_counts == {
        (key, position): len(encodings)
        for key, encodings in encoded_docs.items()
        for position in range(key[1])
    }
    lengths = [
        sum(piece.length for piece in sequence)
        for sequence in assemble_contiguous_sequences(pieces)
    ]
    assert max(lengths, default=0) <= 2048
    assert sum(length < 2048 - queries.MAX_GAP for length in lengths) <= 1


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name):
    rng = random.Random(0)
    fragments = [
        *"ab1.é€😀'\n\t\x85\xa0 　\x1c\x7f\x00",
        " ",
        " ",
        " ",
        "'s",
        " the",
        "<|endoftext|>",
    ]
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)
        ]
        assert encoder.encode(
            pa.array([text.encode() for text in texts])
        ).to_pylist() == encode_texts(texts, name)


def test_packing_respects_all_limits_and_splits_only_oversized_examples(table):
    rng = random.Random(1)
    rows = [
        (
            n,
            generate_text(n, rng.choice([1, 40])),
            generate_text(-n, rng.choice([1, 2, 15])),
        )
        for n in range(300)
    ]
    rows += [(300, None, None), (301, generate_text(1, 200), generate_text(2, 200))]
    limits = SequenceLimits(tokens=256, segments=6, loss_tokens=90)
    examples_df = table("doc_id long, question string, text string", *rows).coalesce(2)
    pieces = pack_examples(
        examples_df, get_tokenizer_path(), 1, limits, prompt="question"
    ).collect()
    sequences = assemble_contiguous_sequences(pieces)
    usage = np.array(
        [
            np.sum([(p.length, 1, p.loss_tokens) for p in sequence], axis=0)
            for sequence in sequences
        ]
    )
    assert (usage <= [256, 6, 90]).all()
    assert len(sequences) <= 1.2 * (usage.sum(axis=0) / [256, 6, 90]).max()
    for (doc_id, _, _), question_ids, answer_ids in zip(
        rows, *(encode_texts([row[i] for row in rows]) for i in (1, 2))
    ):
        doc_pieces = sorted(
            (piece for piece in pieces if piece.doc_id == doc_id),
            key=lambda piece: piece.start,
        )
        assert len(doc_pieces) == 1 or doc_id == 301
        assert [piece.start for piece in doc_pieces] == [
            0,
            *accumulate(piece.length for piece in doc_pieces[:-1]),
        ]
        assert np.frombuffer(
            b"".join(piece.ids for piece in doc_pieces), "<u4"
        ).tolist() == [*question_ids, *answer_ids, 1]
        assert sum(piece.loss_tokens for piece in doc_pieces) == len(answer_ids) + 1


def test_packing_selects_example_that_best_fits_remaining_capacity(table):
    # The first example uses almost no loss budget, so the shorter but loss-heavy third is chosen over the second.
    rows = [(1, " a" * 59, ""), (2, " a" * 29, ""), (3, "", " a" * 19)]
    examples_df = table("doc_id long, question string, text string", *rows).coalesce(1)
    pieces = pack_examples(
        examples_df,
        get_tokenizer_path(),
        1,
        SequenceLimits(100, 10, 100),
        prompt="question",
    ).collect()
    assert sorted(
        [piece.doc_id for piece in sequence]
        for sequence in assemble_contiguous_sequences(pieces)
    ) == [[1, 3], [2]]


def test_assembled_sequences_round_trip_examples_and_mask_prompts_and_padding(table):
    rows = [(n, generate_text(n, n % 7), generate_text(-n, n % 11)) for n in range(40)]
    rows += [(None, None, None), (41, generate_text(1, 100), generate_text(2, 100))]
    examples_df = table("doc_id long, question string, text string", *rows).coalesce(2)
    pieces_df = materialize(
        pack_examples(
            examples_df,
            get_tokenizer_path(),
            1,
            SequenceLimits(128, 4, 60),
            prompt="question",
        )
    )
    reconstructed = defaultdict(dict)
    for sequence in assemble_sequences(
        pieces_df, pad_id=70_000, tokens=128, stored=True
    ).collect():
        token_mask_pairs = list(
            zip(
                np.frombuffer(sequence.ids, "<u4").tolist(),
                sequence.loss_mask,
                strict=True,
            )
        )
        *offsets, unpadded_length = accumulate(
            (segment.length for segment in sequence.segments), initial=0
        )
        assert [segment.offset for segment in sequence.segments] == offsets
        assert token_mask_pairs[unpadded_length:] == [(70_000, 0)] * (
            128 - unpadded_length
        )
        for doc_id, start, offset, length in sequence.segments:
            reconstructed[doc_id].update(
                enumerate(token_mask_pairs[offset : offset + length], start)
            )
    for (doc_id, _, _), question_ids, answer_ids in zip(
        rows, *(encode_texts([row[i] for row in rows]) for i in (1, 2))
    ):
        expected = [
            *((token, 0) for token in question_ids),
            *((token, 1) for token in [*answer_ids, 1]),
        ]
        assert reconstructed[doc_id] == dict(enumerate(expected))
    assert assemble_sequences(pieces_df.limit(0), pad_id=0).isEmpty()
    with pytest.raises(SparkRuntimeException, match="more than 64 tokens"):
        assemble_sequences(pieces_df, pad_id=0, tokens=64).collect()


def test_recomputed_sequences_use_the_same_packing(table):
    examples_df = table(
        "doc_id long, text string", *((n, generate_text(n, 5)) for n in range(60))
    ).coalesce(1)
    # Row order changes on every evaluation, simulating recomputation after shuffle output is lost.
    random_order_df = examples_df.sortWithinPartitions(
        reflect(lit("java.util.UUID"), lit("randomUUID"))
    )
    sequences_df = assemble_sequences(
        pack_examples(
            random_order_df, get_tokenizer_path(), 1, SequenceLimits(128, 2, 128)
        ),
        0,
        128,
    )
    splits = [
        sequences_df.filter(col("sequence_id") % 2 == parity).collect()
        for parity in (0, 1)
    ]
    assert sorted(
        segment.doc_id for split in splits for row in split for segment in row.segments
    ) == list(range(60))
