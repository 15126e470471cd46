"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BENCHMARK_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def windows(items, width):
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def without_repeats(texts, width):
    """Remove repeated byte windows. Return (removed byte count, removed span count, remaining bytes) per text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(window) for data in encoded for window in windows(data, width)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows(data, width)):
            if counts[hash(window)] > 1:
                duplicate_mask[start : start + width] = b"\1" * width
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                sum(duplicate_mask),
                sum(is_duplicate for is_duplicate, _ in groupby(duplicate_mask)),
                remaining,
            )
        )
    return results


def near_duplicate_groups(texts):
    """Return (shingle count, lowest text index in its near-duplicate connected component) per text."""
    tokenized = [tuple(WORD.findall(lower_ascii(text))) for text in texts]
    shingle_sets = [
        set(windows(words, min(5, len(words)))) if words else set()
        for words in tokenized
    ]
    labels = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 75 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [(len(shingles), label) for shingles, label in zip(shingle_sets, labels)]


def base_statistics(text):
    """Count words, word characters, symbols, duplicate lines and repeated-trigram words, and flag base rule failure."""
    text = text or ""
    words = tuple(WORD.findall(text))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    counts = Counter(windows(words, 3))
    repeated_word_count = len(
        {
            start + offset
            for start, trigram in enumerate(windows(words, 3))
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 100 * repeated_word_count > 50 * len(words)
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def benchmark_hits(texts, items, width=13):
    """Return (word count, matched word count, matching benchmark item IDs, contamination flag) per text."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = tuple(BENCHMARK_WORD.findall(lower_ascii(text)))
        for window in windows(words, min(width, len(words))) if words else []:
            item_ids_by_window[window].add(item_id)
    results = []
    lengths = set(map(len, item_ids_by_window))
    for text in texts:
        words = tuple(BENCHMARK_WORD.findall(lower_ascii(text)))
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, window in enumerate(windows(words, length)):
                if window in item_ids_by_window:
                    hit_positions.update(range(start, start + length))
                    matched_ids.update(item_ids_by_window[window])
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids - {None})),
                contaminated,
            )
        )
    return results
