"""Sequence packing as vector bin packing, with simultaneous limits on tokens, segments and loss tokens."""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import batched, islice
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    collect_list,
    concat,
    lit,
    lpad,
    make_valid_utf8,
    raise_error,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystar.functions.names import ColumnOrName, column, alias_expressions
from tallystar.llm.tasks import Batches, map_batches, slice_by_bytes
from tallystar.llm.tokens import Encoder, encoder_for
from tallystar.scratch import materialize

_TOKENIZE_BATCH_BYTES = 1 << 22
_POOL_SIZE = 1024
_SEQUENCES_PER_BATCH = 512
_SEQUENCE_BITS = 33
_ID_BYTES = 4
_PIECE_SCHEMA = "start long, length long, loss_tokens long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError(f"every limit must be positive, got {self}")


class _Piece(NamedTuple):
    """A contiguous slice of an example's token IDs. The first ``prompt_tokens`` are excluded from the loss."""

    doc_id: Any
    doc_tokens: int
    start: int
    prompt_tokens: int
    ids: np.ndarray

    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, len(self.ids) - self.prompt_tokens

    def cut(self, tokens: int, loss_tokens: int) -> tuple["_Piece", "_Piece"]:
        """Split into the longest prefix that fits both limits and the remainder."""
        length = min(len(self.ids), tokens, self.prompt_tokens + loss_tokens)
        prompt_length = min(self.prompt_tokens, length)
        # Copy the slice so that a buffered piece does not keep its whole batch's token IDs in memory.
        head = self._replace(prompt_tokens=prompt_length, ids=self.ids[:length].copy())
        remainder = self._replace(
            prompt_tokens=self.prompt_tokens - prompt_length, ids=self.ids[length:]
        )
        return head, remainder._replace(start=self.start + length)


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    *,
    prompt: ColumnOrName | None = None,
    max_gap: int | None = None,
) -> DataFrame:
    """Tokenize examples and pack them into sequences. Returns one row per piece.

    An example consists of the optional ``prompt`` tokens, the ``text`` tokens and ``eos_id``. Only the prompt is
    excluded from the loss. By default, an example is split only if it exceeds a limit on its own. With ``max_gap``, an
    example is also split to fill any sequence that would otherwise have room for more than that many tokens, which
    suits continuous text better than instruction data.

    Each piece has ``doc_id``, ``start`` (token offset in its example), ``length``, ``loss_tokens`` (number of trailing
    tokens included in the loss), ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence, contiguous from 0) and
    ``ids`` (little-endian uint32). A null text or prompt is treated as empty, so every row, including duplicates,
    produces at least ``eos_id``.

    Each task packs its own partition using a bounded pool, so no tokens are shuffled. Sequence IDs are unique but not
    consecutive. A retried task reproduces them only for the same rows in the same order, which a shuffle does not
    guarantee. Materialize the pieces before shuffling them by sequence, as ``assemble_sequences`` does.
    """
    tokenizer_broadcast = examples.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    text_cols = {
        "prompt": lit("") if prompt is None else column(prompt),
        "text": F.col("text"),
    }
    utf8_cols = {
        name: make_valid_utf8(coalesce(col, lit(""))).cast("binary")
        for name, col in text_cols.items()
    }
    inputs = examples.select("doc_id", *alias_expressions(**utf8_cols))
    schema = f"doc_id {inputs.dtypes[0][1]}, {_PIECE_SCHEMA}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def pack_partition(batches: Batches) -> Batches:
        pieces = _tokenize_into_pieces(
            batches, encoder_for(tokenizer_broadcast.value), eos_id, limits
        )
        indexed_sequences = enumerate(
            _pack_pieces(pieces, limits, max_gap),
            TaskContext.get().partitionId() << _SEQUENCE_BITS,
        )
        for sequences in batched(indexed_sequences, _SEQUENCES_PER_BATCH):
            yield pa.record_batch(
                list(map(list, zip(*_iter_placement_rows(sequences)))),
                schema=arrow_schema,
            )

    return map_batches(inputs, pack_partition, schema)


def assemble_sequences(
    pieces: DataFrame,
    pad_id: int,
    tokens: int = SequenceLimits.tokens,
    *,
    stored: bool = False,
) -> DataFrame:
    """Assemble the pieces from a single ``pack_examples`` call into one training-ready row per sequence.

    Each row has ``sequence_id``, ``ids`` (little-endian uint32, padded to length ``tokens`` with ``pad_id``),
    ``loss_mask`` (one byte per token: 0 for prompts and padding, otherwise 1) and ordered ``segments``. Each segment
    has ``doc_id``, ``start``, ``offset`` and ``length``; attention should not cross segment boundaries. Empty input
    returns no rows, and a sequence longer than ``tokens`` fails the job. Token IDs are shuffled once, by sequence.

    The pieces are first materialized to shared storage unless ``stored`` says they already are. Without this,
    recomputation after an executor loss could mix two different packings, dropping or duplicating examples.
    """
    pieces = pieces if stored else materialize(pieces)

    def concat_and_pad(parts: Column, size: int, padding: bytes) -> Column:
        return rpad(
            aggregate(parts, lit(b""), lambda acc, part: concat(acc, part)),
            size,
            lit(padding),
        )

    target_mask = rpad(lit(b""), F.col("loss_tokens").cast("int"), lit(b"\1"))
    mask = lpad(target_mask, F.col("length").cast("int"), lit(b"\0"))
    piece = struct(
        "offset",
        "ids",
        *alias_expressions(
            mask=mask, segment=struct("doc_id", "start", "offset", "length")
        ),
    )
    aggregations = alias_expressions(
        pieces=sort_array(collect_list(piece)), used=F.sum("length")
    )
    padded_ids = concat_and_pad(
        F.col("pieces.ids"), _ID_BYTES * tokens, pad_id.to_bytes(_ID_BYTES, "little")
    )
    ids = when(F.col("used") <= tokens, padded_ids).otherwise(
        raise_error(f"a sequence has more than {tokens} tokens")
    )
    output_cols = alias_expressions(
        ids=ids,
        loss_mask=concat_and_pad(F.col("pieces.mask"), tokens, b"\0"),
        segments=F.col("pieces.segment"),
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(*aggregations)
        .select("sequence_id", *output_cols)
    )


def _tokenize_into_pieces(
    batches: Batches, encoder: Encoder, eos_id: int, limits: SequenceLimits
) -> Iterator[_Piece]:
    eos_suffix = np.array([eos_id], np.uint32)
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _TOKENIZE_BATCH_BYTES):
            prompts, texts = (
                _to_numpy_arrays(encoder.encode(batch[name][row_slice]))
                for name in ("prompt", "text")
            )
            for doc_id, prompt_ids, text_ids in zip(
                batch["doc_id"][row_slice].to_pylist(), prompts, texts
            ):
                ids = np.concatenate([prompt_ids, text_ids, eos_suffix])
                remainder = _Piece(doc_id, len(ids), 0, len(prompt_ids), ids)
                while len(remainder.ids):
                    piece, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
                    yield piece


def _to_numpy_arrays(list_array: pa.ListArray) -> list[np.ndarray]:
    return np.split(list_array.values.to_numpy(), list_array.offsets.to_numpy()[1:-1])


def _pack_pieces(
    pieces: Iterator[_Piece], limits: SequenceLimits, max_gap: int | None
) -> Iterator[list[_Piece]]:
    """Pack pieces with the dot-product heuristic of Panigrahy et al. (2011), refilling the pool after each placement.

    Demands and remaining capacity are normalized by the limits. Among the pieces that fit, choose the one whose demand
    has the largest dot product with the sequence's remaining capacity, which favors its least-used dimensions.
    """
    capacity = np.array(astuple(limits))
    pool = list(islice(pieces, _POOL_SIZE))
    demands = np.array([piece.demand() for piece in pool], float).T.copy()
    sequence, remaining = [], capacity.copy()
    while pool:
        pool_demands = demands[:, : len(pool)]
        scores = (remaining / capacity**2) @ pool_demands
        fits = (pool_demands <= remaining[:, None]).all(axis=0)
        if fits.any():
            best_idx = np.argmax(scores * fits)
            selected = pool[best_idx]
            replacement = next(pieces, None)
        elif (
            max_gap is not None
            and remaining[1] > 0
            and min(remaining[0], remaining[2]) > max_gap
        ):
            best_idx = np.argmax(scores)
            selected, replacement = pool[best_idx].cut(
                int(remaining[0]), int(remaining[2])
            )
        else:
            yield sequence
            sequence, remaining = [], capacity.copy()
            continue
        sequence.append(selected)
        remaining -= selected.demand()
        replacement = replacement or pool.pop()
        if best_idx < len(pool):
            pool[best_idx], demands[:, best_idx] = replacement, replacement.demand()
    if sequence:
        yield sequence


def _iter_placement_rows(
    sequences: Iterable[tuple[int, list[_Piece]]],
) -> Iterator[tuple]:
    for sequence_id, pieces in sequences:
        offset = 0
        for piece in pieces:
            length, _, loss_tokens = piece.demand()
            ids = piece.ids.astype("<u4", copy=False).tobytes()
            yield piece.doc_id, piece.start, length, loss_tokens, piece.doc_tokens, sequence_id, offset, ids
            offset += length
