"""Encode texts as token ids, stored as little-endian unsigned 32-bit integers."""

import json
import re
import string
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import compress, pairwise

import numpy as np
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from reeltally.llm.words import concatenated_ranges, split_words

ID_BYTES = 4

_ID_TYPE = "<u4"
_WORDS_PER_BATCH = 4096
_WORDS_PER_CALL = 256
_WHITE_SPACE_PROBE = b" One two,  it's\t3\n\nfour.\x0b\x0c\r\nFive "

# Word cache layout: slot index bits, and the maximum word length and token count per slot.
_SLOT_BITS = 21
_SLOT_WORD_BYTES = 16
_SLOT_IDS = 7
_SLOT_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)

# CLIP-style preprocessing: lowercase the text and split it into the runs (pre-tokens) that the model encodes.
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
_RUN_PATTERN = _CONTRACTIONS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_RUN_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_RUN_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _RUN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_BYTE_LEVEL_SPACE = "Ġ"

# "Plain" characters are unchanged by NFC and have a single, context-independent lowercase form that is also plain.
_LETTERS = r"A-Za-zÀ-ÖØ-öø-įı-ſЀ-џ"
_PUNCTUATION = re.escape(string.punctuation) + r"¡«»¿‐-‧"
_PLAIN_RUN = re.compile(rf"[{_LETTERS}]+|\n|{_CONTRACTIONS}|[0-9]|[{_PUNCTUATION}]+")

# The concatenated token ids of several texts or words, and the token count of each.
_Encoded = tuple[np.ndarray, np.ndarray]


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, _ID_TYPE).tobytes()


class Encoder:
    """Encode UTF-8 texts as token ids using a ``tokenizers`` JSON definition, without adding special tokens.

    If the tokenizer discards whitespace, a word's ids do not depend on its context, so words are stored in a
    fixed-size cache and only cache misses are encoded. Normalization and pre-tokenization dominate tokenizer run time,
    so when those steps are recognized, words of plain characters take a fast path that sends each pre-token directly
    to the model. Pre-tokens are cached too, so "Word," is cheap to encode after "word". The encoder initializes lazily
    and holds only its definition until first use, which makes it cheap to broadcast.
    """

    def __init__(self, definition: str):
        self._definition = definition

    def __call__(self, texts: Sequence[bytes]) -> list[bytes]:
        return self._by_word(texts) if self._drops_white_space else self._whole(texts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        return self._by_word([_WHITE_SPACE_PROBE]) == self._whole([_WHITE_SPACE_PROBE])

    @cached_property
    def _memory(self) -> np.ndarray:
        ids_field = (
            "ids",
            np.min_scalar_type(max(self._tokenizer.get_vocab().values())),
            _SLOT_IDS,
        )
        return np.zeros(
            1 << _SLOT_BITS,
            [
                ("word", f"S{_SLOT_WORD_BYTES}"),
                ("size", "u1"),
                ("count", "u1"),
                ids_field,
            ],
        )

    @cached_property
    def _not_plain(self) -> re.Pattern:
        """Pattern for words that need the full tokenizer pipeline. Matches every word if the pipeline is unknown."""
        empty_bpe = Tokenizer(BPE())
        empty_bpe.normalizer, empty_bpe.pre_tokenizer = (
            self._tokenizer.normalizer,
            self._tokenizer.pre_tokenizer,
        )
        config = json.loads(empty_bpe.to_str())
        added = self._tokenizer.get_added_tokens_decoder().values()
        if (
            config["normalizer"]
            != {"type": "Sequence", "normalizers": _RUN_NORMALIZERS}
            or config["pre_tokenizer"]
            != {"type": "Sequence", "pretokenizers": _RUN_PRE_TOKENIZERS}
            or any(token.normalized for token in added)
        ):
            return re.compile("")
        return re.compile(
            "|".join(
                [
                    f"[^{_LETTERS}0-9{_PUNCTUATION}]",
                    *(re.escape(token.content) for token in added),
                ]
            )
        )

    def _whole(self, texts: Sequence[bytes]) -> list[bytes]:
        return [
            pack_ids(
                self._tokenizer.encode(_decode_utf8(text), add_special_tokens=False).ids
            )
            for text in texts
        ]

    def _by_word(self, texts: Sequence[bytes]) -> list[bytes]:
        ids, counts = self._recall(texts, self._encode_words)
        return [
            ids[start:end].tobytes()
            for start, end in pairwise([0, *np.cumsum(counts).tolist()])
        ]

    def _recall(
        self, texts: Sequence[bytes], encode: Callable[[list[str]], _Encoded]
    ) -> _Encoded:
        """Encode texts word by word from the cache, falling back to ``encode`` on a miss."""
        words = split_words(texts)
        id_buffer, starts, counts = self._look_up(words.vocabulary, encode)
        counts = counts[words.ids]
        ids = id_buffer[concatenated_ranges(starts[words.ids], counts)]
        return ids, np.diff(np.append(0, np.cumsum(counts))[words.bounds])

    def _look_up(
        self, words: list[bytes], encode: Callable[[list[str]], _Encoded]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat id buffer with each word's start offset and token count, encoding and caching misses."""
        keys = np.array(words, f"S{_SLOT_WORD_BYTES}")
        sizes = np.fromiter(map(len, words), np.int64)
        slots = (
            keys.view(np.uint64).reshape(-1, 2) @ _SLOT_HASH_MULTIPLIERS
            >> np.uint64(64 - _SLOT_BITS)
        ).astype(np.int64)
        entries = self._memory.take(slots)
        misses = np.flatnonzero((entries["word"] != keys) | (entries["size"] != sizes))
        starts = np.arange(len(words)) * _SLOT_IDS
        counts = entries["count"].astype(np.int64)
        id_buffer = [entries["ids"].ravel()]
        for indices in _iter_batches(misses, _WORDS_PER_BATCH):
            ids, counts[indices] = encode(
                _decode_utf8(b" ".join([words[i] for i in indices.tolist()])).split(" ")
            )
            id_buffer.append(ids)
        id_buffer = np.concatenate(
            [*id_buffer, np.zeros(_SLOT_IDS, _ID_TYPE)], dtype=_ID_TYPE
        )
        starts[misses] = (
            len(words) * _SLOT_IDS + np.cumsum(counts[misses]) - counts[misses]
        )

        cacheable = misses[
            (sizes[misses] <= _SLOT_WORD_BYTES) & (counts[misses] <= _SLOT_IDS)
        ]
        updates = entries[: len(cacheable)]
        updates["word"], updates["size"], updates["count"] = (
            keys[cacheable],
            sizes[cacheable],
            counts[cacheable],
        )
        updates["ids"] = id_buffer[starts[cacheable, None] + np.arange(_SLOT_IDS)]
        self._memory.put(slots[cacheable], updates)
        return id_buffer, starts, counts

    def _encode_words(self, words: list[str]) -> _Encoded:
        is_plain = np.array(
            [match is None for match in map(self._not_plain.search, words)]
        )
        counts, parts = np.zeros(len(words), np.int64), []
        for mask, encode in (
            (is_plain, self._encode_plain),
            (~is_plain, self._encode_any),
        ):
            if mask.any():
                part_ids, counts[mask] = encode(list(compress(words, mask.tolist())))
                parts.append((mask, part_ids))
        ids = np.empty(counts.sum(), _ID_TYPE)
        for mask, part_ids in parts:
            ids[np.repeat(mask, counts)] = part_ids
        return ids, counts

    def _encode_any(self, words: list[str]) -> _Encoded:
        ids, counts = [], []
        for batch in _iter_batches(words, _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return np.array(ids, _ID_TYPE), np.concatenate(counts)

    def _encode_plain(self, words: list[str]) -> _Encoded:
        pre_tokens = " ".join(_PLAIN_RUN.findall("\n".join(words).lower()))
        return self._recall(pre_tokens.encode().split(b"\n"), self._encode_runs)

    def _encode_runs(self, pre_tokens: list[str]) -> _Encoded:
        ids = []
        counts = []
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        for batch in _iter_batches(pre_tokens, _WORDS_PER_CALL):
            [(byte_level_text, _)] = byte_level.pre_tokenize_str(" ".join(batch))
            for tokens in map(
                self._tokenizer.model.tokenize, byte_level_text.split(_BYTE_LEVEL_SPACE)
            ):
                ids += [token.id for token in tokens]
                counts.append(len(tokens))
        return np.array(ids, _ID_TYPE), np.array(counts)


def _iter_batches(items: Sequence, batch_size: int) -> Iterator[Sequence]:
    return (
        items[start : start + batch_size] for start in range(0, len(items), batch_size)
    )


def _decode_utf8(text: bytes) -> str:
    return text.decode(errors="replace")
