"""Build a shard's suffix array and longest common prefix (LCP) array by induced sorting in external memory.

Follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013). A suffix is *S-type*
if it is smaller than the next one and *L-type* otherwise; an *LMS* (leftmost S-type) suffix is an S-type suffix
preceded by an L-type one. One scan of a priority queue induces the order of all L-type suffixes from the sorted LMS
suffixes, and a reverse scan induces the S-type suffixes from those. The LMS suffixes are sorted by recursing on a
reduced text of at most half the length. Each queued ``(key, position, lcp)`` tuple carries its LCP with its neighbour.

Tuples are processed in blocks so that NumPy can vectorize the work. Neither array is ever fully materialized. Each
level's text is memory-mapped once it exceeds the memory limit.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

from reeltally.llm.spill import SpillQueue, stable_argsort, allocate_zeros
from reeltally.llm.words import concatenated_ranges

# Suffix positions in scan order, and the LCP of each with the previous suffix.
Block = tuple[np.ndarray, np.ndarray]

_TIED = 1 << 30
_MEMORY_SHARES = 10
_WORKING_BYTES_PER_TUPLE = 256
_BUCKETS_PER_LEVEL = 32
_SMALLEST_BLOCK = 8192


class _Level(NamedTuple):
    """The text at one recursion level. A key is twice the symbol, plus one for S-type, which sorts after L-type."""

    keys: np.ndarray
    alphabet: int
    bounds: np.ndarray
    block: int
    memory_bytes: int


def sorted_suffixes(
    symbols: np.ndarray, alphabet_size: int, memory_bytes: int
) -> Iterator[Block]:
    """Return blocks of all suffixes in descending order. The last symbol must be the only 0 (the sentinel).

    Uses about ``memory_bytes`` regardless of text length: each queue and array gets a share and spills beyond it.
    """
    memory_bytes //= _MEMORY_SHARES
    block_size = _choose_block_size(len(symbols), memory_bytes)
    counts = sum(
        np.bincount(symbols[i : i + block_size], minlength=alphabet_size)
        for i in range(0, len(symbols), block_size)
    )
    splitters = np.searchsorted(
        np.cumsum(counts), np.arange(block_size, len(symbols), block_size), side="right"
    )
    return _sort_recursive(symbols, alphabet_size, splitters, memory_bytes)


def with_previous(
    blocks: Iterable[Block],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each non-empty block as ``(previous position, position, lcp)``. The first suffix is its own predecessor."""
    last = None
    for position, lcp in blocks:
        if len(position):
            yield np.concatenate(
                [position[:1] if last is None else last, position[:-1]]
            ), position, lcp
            last = position[-1:]


def _choose_block_size(length: int, memory_bytes: int) -> int:
    return max(
        1,
        min(
            max(length // _BUCKETS_PER_LEVEL, _SMALLEST_BLOCK),
            memory_bytes // _WORKING_BYTES_PER_TUPLE,
        ),
    )


def _sort_recursive(
    symbols: np.ndarray, alphabet_size: int, splitters: np.ndarray, memory_bytes: int
) -> Iterator[Block]:
    """Sort the suffixes of one recursion level.

    ``splitters`` are the symbols at ranks one block apart. Each gets its own buckets, which keeps the others small.
    """
    if len(symbols) == 1:
        yield np.zeros(1, np.int64), np.zeros(1, np.int64)
        return
    block_size = _choose_block_size(len(symbols), memory_bytes)
    bounds = np.unique(
        np.concatenate(
            [
                [0, 2 * alphabet_size],
                2 * splitters,
                2 * splitters + 1,
                2 * splitters + 2,
            ]
        )
    )
    level = _Level(
        _build_keys(symbols, alphabet_size, block_size, memory_bytes),
        alphabet_size,
        bounds,
        block_size,
        memory_bytes,
    )
    lms_positions, ranks, rank_splitters = _rank_lms_substrings(level)
    reduced_blocks = _sort_recursive(ranks, len(ranks), rank_splitters, memory_bytes)
    yield from _induce_all(
        level, _expand_reduced_suffixes(level, lms_positions, reduced_blocks)
    )


def _build_keys(
    symbols: np.ndarray, alphabet_size: int, block_size: int, memory_bytes: int
) -> np.ndarray:
    keys = allocate_zeros(
        len(symbols), np.min_scalar_type(-2 * alphabet_size - 1), memory_bytes
    )
    keys[-1] = 2 * symbols[-1] + 1
    for end in range(len(symbols) - 1, 0, -block_size):
        start = max(0, end - block_size)
        current = symbols[start:end]
        following = symbols[start + 1 : end + 1]
        is_s_type = np.append(current < following, keys[end] & 1)
        # In a run of equal symbols, every suffix has the same type as the last one.
        run_ends = np.minimum.accumulate(
            np.where(current != following, np.arange(len(current)), len(current))[::-1]
        )[::-1]
        keys[start:end] = 2 * current.astype(keys.dtype) + is_s_type[run_ends]
    return keys


def _is_lms(level: _Level, position: np.ndarray) -> np.ndarray:
    return (level.keys[position] & 1) > (level.keys[position - 1] & 1)


def _iter_unsorted_lms(level: _Level) -> Iterator[Block]:
    for start in range(0, len(level.keys), level.block):
        is_s_type = level.keys[start : start + level.block + 1] & 1
        position = start + 1 + np.flatnonzero(is_s_type[1:] > is_s_type[:-1])
        yield position, np.full(len(position), _TIED)


def _rank_lms_substrings(level: _Level) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the LMS positions in text order, the rank of each LMS substring, and splitters for those ranks.

    Inducing with all LMS suffixes treated as tied sorts the LMS substrings and leaves exactly the equal ones tied.
    """
    num_lms = sum(len(position) for position, _ in _iter_unsorted_lms(level))
    stride = _choose_block_size(num_lms, level.memory_bytes)
    bucket_width = 2 * level.block
    by_position = SpillQueue(
        np.arange(0, len(level.keys) + bucket_width, bucket_width),
        level.block,
        level.memory_bytes,
    )
    splitters = []
    num_ranked = 0
    group_offset = 0
    last_group = -1
    last_rank = num_lms
    for position, lcp in _induce_all(level, _iter_unsorted_lms(level)):
        groups = group_offset + np.cumsum(lcp < _TIED)
        group_offset = groups[-1]
        lms_indices = np.flatnonzero(_is_lms(level, position))
        if lms_indices.size:
            rank = last_rank - np.cumsum(
                np.diff(groups[lms_indices], prepend=last_group) > 0
            )
            by_position.push(np.stack([position[lms_indices], rank]))
            splitters.extend(rank[(-num_ranked - 1) % stride :: stride])
            num_ranked = num_ranked + len(rank)
            last_group = groups[lms_indices[-1]]
            last_rank = rank[-1]

    lms_positions = allocate_zeros(num_lms, np.int64, level.memory_bytes)
    ranks = allocate_zeros(num_lms, np.int64, level.memory_bytes)
    offset = 0
    for (position, rank), _ in by_position.drain():
        (
            lms_positions[offset : offset + len(rank)],
            ranks[offset : offset + len(rank)],
        ) = (position, rank)
        offset += len(rank)
    return lms_positions, ranks, np.array(splitters, np.int64)


def _expand_reduced_suffixes(
    level: _Level, lms_positions: np.ndarray, reduced_blocks: Iterable[Block]
) -> Iterator[Block]:
    """Map the reduced text's sorted suffixes and LCPs back to LMS positions and LCPs in this level's text."""
    for previous, index, reduced_lcp in with_previous(reduced_blocks):
        position = lms_positions[index]
        mismatch_start = lms_positions[index + reduced_lcp]
        yield position, mismatch_start - position + _compute_lcp(
            level, mismatch_start, lms_positions[previous + reduced_lcp]
        )


def _galloping_run_lengths(
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
    count: int,
    budget: float = np.inf,
) -> np.ndarray:
    """For each of ``count`` items, count the consecutive steps from 0 for which ``predicate(items, steps)`` is true.

    The window grows exponentially, so long runs take few iterations. Stops early once their total exceeds ``budget``.
    """
    lengths = np.zeros(count, np.int64)
    active = np.arange(count)
    offset = 0
    width = 1
    while active.size and budget >= 0:
        increments = np.logical_and.accumulate(
            predicate(active, offset + np.arange(width)[:, None])
        ).sum(axis=0)
        lengths[active] += increments
        active = active[increments == width]
        offset = offset + width
        budget = budget - increments.sum()
        width = max(1, min(2 * width, _SMALLEST_BLOCK // (active.size + 1)))
    return lengths


def _compute_lcp(level: _Level, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute LCPs by direct comparison. Each pair of suffixes is known to differ within one LMS substring or run."""

    def symbols_match(pairs: np.ndarray, steps: np.ndarray) -> np.ndarray:
        left_pos, right_pos = left[pairs], right[pairs]
        key_xor = level.keys.take(left_pos + steps, mode="clip") ^ level.keys.take(
            right_pos + steps, mode="clip"
        )
        return (key_xor >> 1 == 0) & (left_pos != right_pos)

    return _galloping_run_lengths(symbols_match, len(left))


def _induce_all(level: _Level, lms_blocks: Iterable[Block]) -> Iterator[Block]:
    """Induce all suffixes from the LMS suffixes. Both input and output are in descending order."""

    def induce_l_type() -> Iterator[Block]:
        for position, lcp in _induce(level, lms_blocks, flip=0):
            l_type_indices = np.flatnonzero(level.keys[position] & 1 == 0)
            yield position[l_type_indices], lcp[l_type_indices]

    return _induce(level, induce_l_type(), flip=-1)


def _build_seed_queue(level: _Level, seeds: Iterable[Block], flip: int) -> SpillQueue:
    """Build a queue of the seed suffixes. They arrive in reverse order, so each LCP shifts to the previous suffix."""
    queue = SpillQueue(
        -level.bounds[::-1] if flip else level.bounds, level.block, level.memory_bytes
    )

    def push(position: np.ndarray, lcp: np.ndarray) -> None:
        queue.push(
            np.stack([level.keys[position] ^ flip, position, lcp])[:, ::-1], front=True
        )

    for previous, position, lcp in with_previous(seeds):
        start = int(previous[0] == position[0])
        push(previous[start:], lcp[start:])
    push(position[-1:], np.zeros(1, np.int64))
    return queue


def _induce(level: _Level, seeds: Iterable[Block], flip: int) -> Iterator[Block]:
    """Run one induction scan: pop suffixes in order, and push the suffix at ``position - 1`` if its key is even.

    ``flip`` is 0 to ascend or -1 to descend. Inverting a key's bits reverses the order and swaps S-type with L-type.
    An induced suffix's LCP with the previous one of the same key is one plus the minimum LCP between their inducers.
    """
    queue = _build_seed_queue(level, seeds, flip)
    last_induced_at = allocate_zeros(level.alphabet, np.int64, level.memory_bytes)
    # Monotonic stack: only an LCP smaller than all later ones can be the minimum of a range ending at the current rank.
    stack_ranks = stack_lcps = np.zeros(0, np.int64)
    num_scanned, last = 0, None
    for tuples, limit in queue.drain():
        tuples, num_in_block = _induce_within_block(level, tuples, limit, flip)
        key, position, lcp = tuples
        # The text is treated as circular: its first suffix induces its last, which ends a descending scan.
        position[-1] %= len(level.keys)
        last_key, last_position = last or (key[0] - 1, position[0])
        key_starts = np.flatnonzero(_differs_from_previous(key, last_key))
        lcp[key_starts] = _compute_lcp(
            level,
            position[key_starts],
            np.where(key_starts, position[key_starts - 1], last_position),
        )

        preceding_keys = level.keys[position - 1] ^ flip
        inducers = np.flatnonzero(preceding_keys & 1 == 0)
        # Skip the suffixes induced within the block: they have the smallest induced keys and are already scanned.
        inducers = inducers[stable_argsort(preceding_keys[inducers])[num_in_block:]]
        induced_keys = preceding_keys[inducers]
        ends = len(stack_lcps) + inducers
        starts = np.concatenate([ends[:1], ends[:-1] + 1])
        run_starts = np.flatnonzero(_differs_from_previous(induced_keys, 1))
        starts[run_starts] = np.searchsorted(
            stack_ranks, last_induced_at[induced_keys[run_starts] >> 1], side="right"
        )
        last_induced_at[induced_keys[run_starts - 1] >> 1] = (
            num_scanned + inducers[run_starts - 1]
        )
        rmq = _RangeMinQuery(np.concatenate([stack_lcps, lcp]))
        queue.push(
            np.stack(
                [
                    induced_keys,
                    position[inducers] - 1,
                    np.minimum(rmq.least(starts, ends) + 1, _TIED),
                ]
            )
        )

        minima_indices = rmq.record_lows()
        stack_indices = minima_indices[minima_indices < len(stack_lcps)]
        block_indices = minima_indices[len(stack_indices) :] - len(stack_lcps)
        stack_ranks = np.concatenate(
            [stack_ranks[stack_indices], num_scanned + block_indices]
        )
        stack_lcps = np.concatenate([stack_lcps[stack_indices], lcp[block_indices]])
        num_scanned = num_scanned + len(key)
        last = (key[-1], position[-1])
        yield position, lcp


def _differs_from_previous(values: np.ndarray, preceding: int) -> np.ndarray:
    return np.concatenate([values[:1] != preceding, values[1:] != values[:-1]])


def _induce_within_block(
    level: _Level, tuples: np.ndarray, limit: int, flip: int
) -> tuple[np.ndarray, int]:
    """Merge into a block the suffixes it induces with keys below ``limit``. Return the block and the number added.

    These form chains going back from some of its tuples, the *roots*. If there are too many, the queue handles them.
    """
    key, position, lcp = tuples

    def is_induced_in_block(starts: np.ndarray, steps: np.ndarray | int) -> np.ndarray:
        preceding_keys = level.keys.take(starts - steps - 1, mode="wrap") ^ flip
        return (preceding_keys < limit) & (preceding_keys & 1 == 0)

    if (
        key[0] >= limit
        or not (roots := np.flatnonzero(is_induced_in_block(position, 0))).size
    ):
        return tuples, 0
    lengths = _galloping_run_lengths(
        lambda chains, steps: is_induced_in_block(position[roots[chains]], steps),
        len(roots),
        level.block,
    )
    if lengths.sum() > level.block:
        return tuples, 0

    root = np.repeat(roots, lengths + 1)
    depth = concatenated_ranges(np.zeros_like(roots), lengths + 1)
    node_position = position[root] - depth
    node_key = (level.keys[node_position] ^ flip).astype(np.int64)
    # For equal keys, queued tuples sort first, followed by the induced suffixes in the order of their inducers.
    order, left, right = _sort_chains(
        node_key * (len(key) + 1) + np.where(depth, len(key), root), depth
    )

    # Where adjacent chains diverge, either both are at queued tuples with the same key, or the text soon differs.
    is_queued = (depth[left] + depth[right] == 0) & (node_key[left] == node_key[right])
    induced_lcp = depth[order[1:]] - depth[right]
    induced_lcp[is_queued] += _RangeMinQuery(lcp).least(
        root[left[is_queued]] + 1, root[right[is_queued]]
    )
    divergence_positions = [
        node_position[nodes[~is_queued]] % len(level.keys) for nodes in (left, right)
    ]
    induced_lcp[~is_queued] += _compute_lcp(level, *divergence_positions)

    insert_at = np.searchsorted(key, node_key[order], side="right")
    induced_tuples = np.stack(
        [
            node_key[order],
            node_position[order],
            np.minimum(np.append(0, induced_lcp), _TIED),
        ]
    )
    after_queued = np.flatnonzero(_differs_from_previous(insert_at, 0))
    neighbours = position[insert_at[after_queued] - 1], induced_tuples[
        1, after_queued
    ] % len(level.keys)
    induced_tuples[2, after_queued] = _compute_lcp(level, *neighbours)
    merge_order = np.insert(
        np.arange(len(key)), insert_at, len(key) + np.arange(len(order))
    )
    return np.concatenate([tuples, induced_tuples], axis=1).take(
        merge_order, axis=1
    ), len(order)


def _sort_chains(
    labels: np.ndarray, depth: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort nodes by the labels on their path to the root, using prefix doubling. Roots have depth 0 and unique labels.

    Returns the non-root nodes in order and, for each adjacent pair, the first nodes on their paths whose labels differ.
    """
    ancestor = np.arange(len(depth)) - (depth > 0)
    levels = []
    distinct, rank = np.unique(labels, return_inverse=True)
    while len(distinct) < len(depth):
        levels.append((rank, ancestor))
        distinct, rank = np.unique(
            rank * len(depth) + rank[ancestor], return_inverse=True
        )
        ancestor = ancestor[ancestor]
    order = stable_argsort(rank)
    order = order[depth[order] > 0]
    left, right = order[:-1], order[1:]
    for rank, ancestor in reversed(levels):
        same_rank = rank[left] == rank[right]
        left = np.where(same_rank, ancestor[left], left)
        right = np.where(same_rank, ancestor[right], right)
    return order, left, right


class _RangeMinQuery:
    """A sparse table for range minimum queries: row ``r`` holds the minimum of each window of ``2 ** r`` values."""

    def __init__(self, values: np.ndarray):
        self._table = np.empty((len(values).bit_length(), len(values)), np.int32)
        self._table[0] = values
        for row in range(1, len(self._table)):
            half = 1 << (row - 1)
            width = len(values) - (1 << row) + 1
            prev_row = self._table[row - 1]
            np.minimum(
                prev_row[:width],
                prev_row[half : half + width],
                out=self._table[row, :width],
            )

    def least(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each inclusive range."""
        rows = (np.frexp(ends - starts + 1)[1] - 1).astype(np.int64)
        flat = self._table.ravel()
        row_offsets = rows * self._table.shape[1]
        return np.minimum(
            flat[row_offsets + starts], flat[row_offsets + ends + 1 - (1 << rows)]
        )

    def record_lows(self) -> np.ndarray:
        """Return the indices of values that are strictly smaller than all later values."""
        suffix_min = np.minimum.accumulate(self._table[0, ::-1])[::-1]
        return np.flatnonzero(np.append(suffix_min[:-1] < suffix_min[1:], True))
