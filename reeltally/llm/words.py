"""Split batches of texts into dictionary-encoded words, so each distinct word only needs to be processed once."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"


class TokenizedTexts(NamedTuple):
    """The concatenated words of several texts as indices into ``vocabulary``, with text boundaries in ``bounds``."""

    vocabulary: list[bytes]
    ids: np.ndarray
    bounds: np.ndarray

    def ranges(self) -> Iterator[tuple[int, int]]:
        """Return each text's ``(start, end)`` offsets into ``ids``."""
        return pairwise(self.bounds.tolist())


def find_word_offsets(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of words delimited by ASCII whitespace."""
    codes = np.frombuffer(data, np.uint8)
    in_word = np.zeros(len(codes) + 2, bool)
    in_word[1:-1] = (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r")))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    return boundaries[::2], boundaries[1::2]


def split_words(texts: Sequence[bytes]) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Identical words share an id, which is a vocabulary index rather than a hash."""
    data = b" ".join(texts)
    starts, ends = find_word_offsets(data)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.translate(None, WHITE_SPACE)),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
    return TokenizedTexts(
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
        bounds,
    )


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the ranges ``[start, start + length)`` into one array."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one ``[start, end)`` row per maximal run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2)
