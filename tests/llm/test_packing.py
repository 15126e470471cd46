"""Test the packing heuristic against its definition and check that sequences preserve every token ID."""

import random
import string
import zlib
from collections import Counter, defaultdict
from unittest.mock import Mock

import pytest
from tokenizers import AddedToken, Tokenizer, normalizers, pre_tokenizers

from reeltally.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from reeltally.llm.queries import TOKENIZER_FILE, packed_pieces
from reeltally.llm.tokens import ID_BYTES, Encoder, pack_ids
from tests.builders import collect_rows
from tests.compare import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_prose,
    read_stored_rows,
    table,
    tokenizer_path,
)


def reference_token_ids(texts, name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name):
    parts = [
        *"aZ9 \t\n\x0b\x0c\r\0\x1c\x85\u00a0\u0301ΣİßÉ.'😀",
        "'s",
        "'ll",
        "<|endoftext|>",
        " the",
        "e\u0301",
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(random.Random(seed).choices(parts, k=40)) for seed in range(300)),
    ]
    with open(tokenizer_path(name), encoding="utf-8") as tokenizer_file:
        encode = Encoder(tokenizer_file.read())
    for _ in range(2):
        assert encode([text.encode() for text in texts]) == [
            pack_ids(ids) for ids in reference_token_ids(texts, name)
        ]


def assert_encodes_like(tokenizer, texts):
    expected = [
        pack_ids(encoding.ids)
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert Encoder(tokenizer.to_str())([text.encode() for text in texts]) == expected


def test_word_is_encoded_once_regardless_of_case_and_punctuation():
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    encode = Encoder(tokenizer.to_str())
    encode([b"( ) , . !"])
    encode._tokenizer = spy = Mock(wraps=tokenizer)
    texts = ["zebra Zebra, ZEBRA!", "(zebra) zebra. zebra😀"]
    assert [encode([text.encode()])[0] for text in texts] == [
        pack_ids(ids) for ids in reference_token_ids(texts)
    ]
    assert [call.args[0] for call in spy.encode.call_args_list] == [["zebra😀"]]
    assert [call.args[0] for call in spy.model.tokenize.call_args_list] == ["zebra"]


def test_plain_word_encoding_matches_full_tokenizer():
    texts = [
        f"{c} J{c} {c}a .{c}= 1{c}{c} '{c}"
        for c in map(chr, [*range(0x600), *range(0x1E00, 0x2200)])
    ]
    parts = [
        *string.punctuation,
        *"sStTdDmM'' 07éÉßЖ’«",
        "re",
        "VE",
        "ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts += ["".join(random.Random(seed).choices(parts, k=12)) for seed in range(3000)]
    assert_encodes_like(Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE)), texts)


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(
            tokenizer, "normalizer", normalizers.Replace("ph", "f")
        ),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
        lambda tokenizer: tokenizer.add_tokens([AddedToken("oto", normalized=True)]),
        lambda tokenizer: tokenizer.add_tokens([AddedToken("oto", normalized=False)]),
    ],
    ids=["normalizer", "pre-tokenizer", "normalized token", "literal token"],
)
def test_encoder_respects_custom_tokenizer_steps_and_added_tokens(change):
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    change(tokenizer)
    assert_encodes_like(tokenizer, ["Photos, 42 PHOTOS and a graph."])


def test_piece_placement_minimizes_sum_of_squares():
    packer, level_counts, rng = (
        SumOfSquaresPacker(20, max_open=1000),
        Counter(),
        random.Random(0),
    )

    def simulate_placement(level, length):
        return (
            level_counts
            - Counter([level])
            + Counter([level + length] if level + length < 20 else [])
        )

    for doc_id in range(500):
        length = rng.randint(1, 20)
        levels = [level for level in [0, *level_counts] if level + length <= 20]
        best_level = min(
            levels,
            key=lambda level: (
                sum(n * n for n in simulate_placement(level, length).values()),
                -level,
            ),
        )
        assert packer.best_level(length) == best_level
        closed_windows = list(
            packer.add(Piece(doc_id, length, 0, bytes(length * ID_BYTES)))
        )
        assert len(closed_windows) == (best_level + length == 20)
        level_counts = simulate_placement(best_level, length)


def test_open_windows_stay_bounded_when_no_pieces_fit_together():
    packer = SumOfSquaresPacker(100, max_open=50)
    closed_windows = [
        window
        for n in range(1000)
        for window in packer.add(Piece(n, 51, 0, bytes(51 * ID_BYTES)))
    ]
    assert len({piece.doc_id for window in closed_windows for piece in window}) >= 950
    assert len(closed_windows + list(packer.finish())) <= 1.04 * 510


def test_sequences_preserve_token_ids_of_all_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_prose(n, n) for n in range(60)),
        make_prose("long", 5000),
        "one",
    ]
    doc_ids = [*range(len(texts) - 2), None, 3]
    docs = table(
        spark,
        [(*row, "own") for row in zip(doc_ids, texts)],
        "doc_id long, text string, data string",
    )
    pieces = pack_documents(
        docs, tokenizer_path(TOKENIZER_FILE), end_id=2, capacity=64, max_open=8
    )
    assert "Exchange" not in physical_plan(pieces)
    sequences = dict(
        collect_rows(assemble_sequences(pieces, 64, pad_id=7), "sequence_id", "ids")
    )
    assert {len(packed_ids) for packed_ids in sequences.values()} == {64 * ID_BYTES}
    actual = Counter(
        (
            doc_id,
            start + i,
            sequences[sequence_id][(offset + i) * ID_BYTES :][:ID_BYTES],
        )
        for doc_id, start, length, sequence_id, offset in collect_rows(
            pieces.drop("doc_tokens", "ids")
        )
        for i in range(length)
    )
    terminated_ids = [[*ids, 2] for ids in reference_token_ids(texts)]
    expected = (
        (doc_id, position, pack_ids([token]))
        for doc_id, ids in zip(doc_ids, terminated_ids)
        for position, token in enumerate(ids)
    )
    assert actual == Counter(expected)


def test_query_packs_every_token_once_with_low_padding(spark, medium_dir):
    doc_ids, texts = zip(*read_stored_rows(medium_dir, "documents", "doc_id", "text"))
    expected = {
        doc_id: [*ids, 2] for doc_id, ids in zip(doc_ids, reference_token_ids(texts))
    }
    packed_counts = Counter()
    offsets_by_sequence = defaultdict(list)
    for doc_id, start, length, crc, doc_tokens, sequence_id, offset in collect_rows(
        packed_pieces(spark, medium_dir)
    ):
        assert (
            start == packed_counts[doc_id]
            and length > 0
            and doc_tokens == len(expected[doc_id])
        )
        assert crc == zlib.crc32(pack_ids(expected[doc_id][start : start + length]))
        packed_counts[doc_id] += length
        offsets_by_sequence[sequence_id].extend(range(offset, offset + length))
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert all(
        sorted(offsets) == list(range(len(offsets))) and len(offsets) <= 4096
        for offsets in offsets_by_sequence.values()
    )
    assert packed_counts.total() >= 0.99 * 4096 * len(offsets_by_sequence)
