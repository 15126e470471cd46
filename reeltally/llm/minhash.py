"""Shingling, MinHash signatures, and a similarity join within a bounded block of texts."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import xxhash

from reeltally.llm.words import concatenated_ranges

_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 4096
_POSTING_LIST_BATCH_SIZE = 16


@dataclass(frozen=True)
class SimilarityRule:
    """Near-duplicate detection settings: the similarity threshold and the required MinHash recall."""

    shingle_words: int = 5
    percent: int = 75
    """Minimum Jaccard similarity of two texts' shingle sets, as a percentage, for them to be near-duplicates."""
    coordinates: int = 64
    miss_rate: float = 1e-6
    """Maximum false negative rate: the probability that a pair at exactly ``percent`` misses the match threshold."""

    @cached_property
    def matches(self) -> int:
        """The match threshold: how many coordinates two signatures must share before their sets are compared."""
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(
            1, sum(probability <= self.miss_rate for probability in binomial_cdf)
        )

    @property
    def prefix(self) -> int:
        """The prefix filter length: matching signatures share at least one of any this many coordinates."""
        return self.coordinates - self.matches + 1

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return np.array(
            [
                [xxhash.xxh32_intdigest(b"", seed) | 1]
                for seed in range(self.coordinates)
            ],
            np.uint32,
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles as sorted 64-bit hashes. A non-blank text shorter than a shingle yields one."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = max(1, min(self.shingle_words, len(word_hashes)))
        hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for offset in range(width):
            hashes ^= word_hashes[offset : offset + len(hashes)]
            hashes *= _WORD_HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]).view(
            np.int64
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum shingle under each permutation. Full 64-bit hashes avoid accidental collisions."""
        if len(shingles) > max(_SHINGLE_BATCH_SIZE, 2 * self.coordinates):
            shingles = np.sort(
                np.concatenate(
                    [self.signature(half) for half in np.array_split(shingles, 2)]
                )
            )
        return shingles[
            (self._multipliers * (shingles.astype(np.uint32) | 1)).argmin(axis=1)
        ]


class SignatureIndex:
    """An inverted index over MinHash signatures. All indexed texts must be non-empty."""

    def __init__(self, texts: Sequence[bytes], rule: SimilarityRule):
        shingle_sets = [rule.shingles(text) for text in texts]
        self._rule = rule
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._set_starts = np.cumsum(self._sizes) - self._sizes
        unique_shingles, self._shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._held = np.zeros(len(unique_shingles), bool)

        tokens = np.stack(
            [rule.signature(shingles) for shingles in shingle_sets]
        ) + np.arange(rule.coordinates)
        _, list_ids, self._list_lengths = np.unique(
            tokens.ravel(), return_inverse=True, return_counts=True
        )
        self._lists = list_ids.reshape(tokens.shape)
        self._list_starts = np.cumsum(self._list_lengths) - self._list_lengths
        self._postings = np.argsort(list_ids) // rule.coordinates

    def join(self, labels: np.ndarray, num_probes: int) -> np.ndarray:
        """Match the first ``num_probes`` texts against all others and label each text by its connected component.

        A component takes its minimum label. Texts sharing a label are already connected, so they are never compared.
        """
        labels = labels.copy()
        for probe in range(num_probes):
            smaller = np.minimum(self._sizes, self._sizes[probe])
            larger = np.maximum(self._sizes, self._sizes[probe])
            eligible = (labels != labels[probe]) & (
                100 * smaller >= self._rule.percent * larger
            )
            eligible[:probe] = False
            if eligible.any() and (candidates := self._matching(probe, eligible)).size:
                labels_to_merge = labels[
                    np.append(self._confirmed(probe, candidates), probe)
                ]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels

    def _matching(self, probe: int, eligible: np.ndarray) -> np.ndarray:
        """Find candidates by counting collisions in the probe's shortest posting lists. Longer lists are not scanned;
        their coordinates are checked only for candidates that can still reach the match threshold.
        """
        rule, probe_lists = self._rule, self._lists[probe]
        by_length = np.argsort(self._list_lengths[probe_lists])
        prefix = probe_lists[by_length[: rule.prefix]]
        postings = self._postings[
            concatenated_ranges(self._list_starts[prefix], self._list_lengths[prefix])
        ]
        collisions = np.bincount(postings, minlength=len(eligible)) * eligible
        candidates = np.flatnonzero(collisions)
        collisions = collisions[candidates]
        for start in range(rule.prefix, rule.coordinates, _POSTING_LIST_BATCH_SIZE):
            coordinates = by_length[start : start + _POSTING_LIST_BATCH_SIZE]
            collisions += (
                self._lists[candidates[:, None], coordinates]
                == probe_lists[coordinates]
            ).sum(axis=1)
            can_match = (
                collisions + (rule.coordinates - start - len(coordinates))
                >= rule.matches
            )
            candidates = candidates[can_match]
            collisions = collisions[can_match]
        return candidates

    def _confirmed(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity with the probe meets the threshold."""
        probe_shingles = self._shingle_ids[self._set_starts[probe] :][
            : self._sizes[probe]
        ]
        sizes = self._sizes[candidates]
        self._held[probe_shingles] = True
        in_probe = self._held[
            self._shingle_ids[concatenated_ranges(self._set_starts[candidates], sizes)]
        ]
        self._held[probe_shingles] = False
        overlap = np.add.reduceat(in_probe, np.cumsum(sizes) - sizes, dtype=np.int64)
        return candidates[
            100 * overlap
            >= self._rule.percent * (len(probe_shingles) + sizes - overlap)
        ]
