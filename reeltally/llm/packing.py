"""Pack documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing") counts the open bins at each fill
level and places each piece to minimize the sum of the squared counts. This keeps a wide range of gap sizes
available, so most bins end up exactly full. Each partition is packed independently, with no shuffle.
"""

import os
from collections import defaultdict, deque
from collections.abc import Hashable, Iterable, Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.batches import chunked, map_rows, to_utf8_bytes
from reeltally.llm.tokens import ID_BYTES, Encoder, pack_ids


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: Hashable
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        return self._replace(
            start=self.start + start, ids=self.ids[start * ID_BYTES : end * ID_BYTES]
        )


class SumOfSquaresPacker:
    """Online bin packer for one document stream. ``add`` and ``finish`` yield the bins they close."""

    def __init__(self, capacity: int, max_open: int):
        self._capacity = capacity
        self._max_open = max_open
        self._counts = np.zeros(capacity + 1, np.int64)
        self._open: dict[int, list[list[Piece]]] = defaultdict(list)

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        """Add a document, first splitting off full bins if it exceeds the capacity."""
        for start in range(0, document.length, self._capacity):
            piece = document.part(start, start + self._capacity)
            level = self.best_level(piece.length)
            bin_pieces = self._take(level) if level else []
            bin_pieces.append(piece)
            if level + piece.length == self._capacity:
                yield bin_pieces
            else:
                self._open[level + piece.length].append(bin_pieces)
                self._counts[level + piece.length] += 1
                if not level and self._counts.sum() > self._max_open:
                    yield from self.finish()

    def best_level(self, length: int) -> int:
        """Return the fill level (0 for a new bin) that minimizes the sum of squares, preferring the fullest on ties."""
        max_level = self._capacity - length
        levels = np.append(np.flatnonzero(self._counts[: max_level + 1] > 0)[::-1], 0)
        source_delta = np.where(levels > 0, 1 - 2 * self._counts[levels], 0)
        target_delta = np.where(
            levels < max_level, 1 + 2 * self._counts[levels + length], 0
        )
        return int(levels[np.argmin(source_delta + target_delta)])

    def finish(self) -> Iterator[list[Piece]]:
        """Flush all open bins, splitting the emptiest to fill the fullest. Only the last can be partially filled."""
        bins = deque(
            (level, bin_pieces)
            for level in sorted(self._open)
            for bin_pieces in self._open.pop(level)
        )
        self._counts[:] = 0
        pending: list[Piece] = []
        while bins or pending:
            level, bin_pieces = bins.pop() if bins else (0, [])
            while level < self._capacity and (pending or bins):
                pending = pending or bins.popleft()[1]
                piece = pending.pop()
                free_space = self._capacity - level
                if piece.length > free_space:
                    pending.append(piece.part(free_space, piece.length))
                bin_pieces.append(piece.part(0, free_space))
                level += bin_pieces[-1].length
            yield bin_pieces

    def _take(self, level: int) -> list[Piece]:
        self._counts[level] -= 1
        return self._open[level].pop()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    end_id: int,
    capacity: int = 4096,
    max_open: int = 4096,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack the ids into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``doc_tokens``, ``start`` within the document, ``length``, ``sequence_id``,
    ``offset`` within the sequence, and ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields
    only ``end_id``. Every row is packed regardless of its ``doc_id``; other columns are ignored.

    Each task keeps at most ``max_open`` bins open. It flushes them on exceeding that limit and at the end of the
    partition, and each flush can leave one partially filled sequence. Sequence ids are unique but not consecutive.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    # Broadcast the encoder so each worker retains it, and its word cache, for as long as tasks keep using it.
    encoder = docs.sparkSession.sparkContext.broadcast(
        Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    pack_partition = partial(
        _pack_stream,
        encoder=encoder,
        end_id=end_id,
        capacity=capacity,
        max_open=max_open,
    )
    # Sort deterministically so a retried task produces the same sequences.
    sorted_docs = docs.select(
        "doc_id", to_utf8_bytes("text").alias("data")
    ).sortWithinPartitions("doc_id", "data")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    numeric_fields = (
        "doc_tokens long, start long, length long, sequence_id long, offset long"
    )
    return map_rows(
        sorted_docs, pack_partition, f"doc_id {id_type}, {numeric_fields}, ids binary"
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per training sequence, with padded ``ids`` and the ``doc_ids`` and ``lengths`` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.rpad(token_ids, capacity * ID_BYTES, F.lit(pack_ids([pad_id]))).alias(
                "ids"
            ),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _pack_stream(
    rows: Iterable[tuple], encoder: Broadcast, end_id: int, capacity: int, max_open: int
) -> Iterator[tuple]:
    encode = encoder.value
    end_token = pack_ids([end_id])
    packer = SumOfSquaresPacker(capacity, max_open)

    def generate_sequences() -> Iterator[list[Piece]]:
        for batch in chunked(rows, lambda row: len(row[1])):
            doc_ids, texts = zip(*batch)
            for doc_id, ids in zip(doc_ids, encode(texts)):
                yield from packer.add(
                    Piece(doc_id, len(ids) // ID_BYTES + 1, 0, ids + end_token)
                )
        yield from packer.finish()

    for sequence_id, sequence in enumerate(
        generate_sequences(), start=TaskContext.get().partitionId() << 32
    ):
        offset = 0
        for piece in sequence:
            yield piece.doc_id, piece.doc_tokens, piece.start, piece.length, sequence_id, offset, piece.ids
            offset += piece.length
