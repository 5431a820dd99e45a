"""Find repeated substrings in a shard of bytes using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is computed by breadth-first backward extension of intervals (Beller, Gog,
Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the Burrows-Wheeler transform",
2013). LCP values are found in increasing order, so the search can stop at the minimum repeat length.
"""

from __future__ import annotations

import numpy as np

from beaconry.llm.tasks import concat_ranges, run_start_mask

# Two ranks and a position are packed into one 63-bit sort key.
POSITION_BITS = 21
MAX_BYTES = 1 << POSITION_BITS
FIRST_DEPTH = 5


def find_repeated_starts(
    data: np.ndarray, eligible: np.ndarray, min_length: int
) -> np.ndarray:
    """Return a mask of ``eligible`` positions whose next ``min_length`` bytes also occur at another eligible one."""
    order = sort_rotations(data, min_length)
    lcp = compute_bounded_lcp(np.roll(data, 1)[order], min_length)
    group_ids = np.cumsum(lcp < min_length)
    sorted_eligible = eligible[order]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[order] = (
        sorted_eligible
        & (np.bincount(group_ids[sorted_eligible], minlength=len(data) + 1) > 1)[
            group_ids
        ]
    )
    return is_repeated


def sort_rotations(data: np.ndarray, depth: int) -> np.ndarray:
    """Sort all rotations by at least their first ``depth`` bytes using prefix doubling, and return their offsets."""
    if len(data) > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes")
    positions = np.arange(len(data))
    keys = np.zeros(len(data), np.int64)
    for offset in range(FIRST_DEPTH):
        keys <<= 8
        keys |= np.roll(data, -offset)
    ranks = np.empty(len(data), np.int32)
    sorted_depth = FIRST_DEPTH
    while True:
        keys <<= POSITION_BITS
        keys |= positions
        keys.sort()
        order = keys & (MAX_BYTES - 1)
        if sorted_depth >= depth:
            return order
        keys >>= POSITION_BITS
        ranks[order] = np.cumsum(run_start_mask(keys), dtype=np.int32) - 1
        keys[:] = ranks
        keys <<= POSITION_BITS
        keys |= np.roll(ranks, -sorted_depth)
        sorted_depth *= 2


def compute_bounded_lcp(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted rotation and its predecessor, capped at ``max_lcp`` bytes."""
    size = len(bwt)
    is_run_start = run_start_mask(bwt)
    run_ids = np.cumsum(is_run_start) - 1
    run_start = np.flatnonzero(is_run_start)
    run_stop = np.append(run_start[1:], size)

    # LF mapping: stably sorting the runs by symbol aligns them with the rotations that start with that symbol.
    symbol_order = np.argsort(bwt[run_start], kind="stable")
    lf_offset = np.empty_like(run_start)
    lf_offset[symbol_order] = (
        np.cumsum((run_stop - run_start)[symbol_order]) - run_stop[symbol_order]
    )
    same_symbol = ~run_start_mask(bwt[run_start[symbol_order]])[1:]
    previous_runs = symbol_order[:-1][same_symbol]
    next_runs = symbol_order[1:][same_symbol]
    previous_stop = np.zeros_like(run_start)
    next_start = np.full_like(run_start, size)
    previous_stop[next_runs], next_start[previous_runs] = (
        run_stop[previous_runs],
        run_start[next_runs],
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts, stops = np.array([0]), np.array([size])
    for prefix_length in range(max_lcp):
        # Extend each interval backward by every symbol it contains, using that symbol's first and last run in it.
        num_runs = run_ids[stops - 1] - run_ids[starts] + 1
        run = concat_ranges(run_ids[starts], num_runs)
        low = np.repeat(starts, num_runs)
        high = np.repeat(stops, num_runs)
        starts = np.sort(
            (np.maximum(run_start[run], low) + lf_offset[run])[
                previous_stop[run] <= low
            ]
        )
        stops = np.sort(
            (np.minimum(run_stop[run], high) + lf_offset[run])[next_start[run] >= high]
        )
        unvisited = lcp[stops] == max_lcp
        starts = starts[unvisited]
        stops = stops[unvisited]
        lcp[stops] = prefix_length
        if not len(stops):
            break
    return lcp[:size]
