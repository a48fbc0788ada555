"""Front coding of sorted string runs, and a k-way merge using an LCP-aware loser tree.

Strings are the zero-padded rows of a byte matrix. LCP stands for longest common prefix. The tree
follows Bingmann, Eberle and Sanders, "Engineering parallel string sorting" (2017).
"""

from __future__ import annotations

import numpy as np


def as_strings(matrix: np.ndarray) -> np.ndarray:
    """View byte matrix rows as fixed-width strings that NumPy sorts and compares bytewise."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def common_prefix_lengths(matrix: np.ndarray) -> np.ndarray:
    """Return the LCP length, in bytes, of each row and the previous row."""
    is_mismatch = np.ones((len(matrix), matrix.shape[1] + 1), bool)
    np.not_equal(matrix[1:], matrix[:-1], out=is_mismatch[1:, :-1])
    return is_mismatch.argmax(axis=1)


def front_code(
    matrix: np.ndarray, lengths: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Front-code each run, returning the LCP lengths, remaining tail bytes and tail lengths."""
    lcps = common_prefix_lengths(matrix)
    lcps[run_offsets[:-1]] = 0
    column = np.arange(matrix.shape[1], dtype=np.int16)
    in_tail = (column >= lcps.astype(np.int16)[:, None]) & (column < lengths[:, None])
    return lcps, matrix[in_tail], np.maximum(lengths - lcps, 0)


def front_decode(
    lcps: np.ndarray, tails: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Decode front-coded strings into a byte matrix by forward-filling shared prefix bytes."""
    column = np.arange(width, dtype=np.int16)
    row = np.arange(len(lcps))
    matrix = np.zeros((len(lcps), width), np.uint8)
    matrix[(column >= lcps[:, None]) & (column < lengths[:, None])] = tails
    for position in range(width):
        matrix[:, position] = matrix[
            np.maximum.accumulate(row * (lcps <= position)), position
        ]
    return matrix


def merge_runs(
    lcps: list[int],
    tails: bytes,
    tail_offsets: list[int],
    run_offsets: list[int],
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge front-coded runs, returning the string indices in sorted order and their LCP lengths.

    Each tree node stores the losing run and the LCP of its current string with the winner. In each
    comparison both LCPs are relative to the last output string, so the string with the longer LCP
    sorts first. Bytes are compared only when the LCPs are equal, starting after the common prefix.
    """
    n_runs = len(run_offsets) - 1
    n_leaves = 1 << max(n_runs - 1, 0).bit_length()
    cursors = run_offsets[:-1] + [0] * (n_leaves - n_runs)
    ends = run_offsets[1:] + [0] * (n_leaves - n_runs)
    heads = [b""] * n_leaves
    losers: list[int | None] = [None] * n_leaves
    loser_lcps = [0] * n_leaves
    exhausted = -1

    def sift_up(run: int) -> tuple[int, int] | None:
        """Sift up a run's next string. Return (winner, LCP), or None if the tree is incomplete."""
        cursor, lcp = cursors[run], exhausted
        if cursor < ends[run]:
            lcp = lcps[cursor]
            tail = tails[tail_offsets[cursor] : tail_offsets[cursor + 1]]
            heads[run] = (heads[run][:lcp] + tail).ljust(width, b"\0")
        node = (run + n_leaves) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                return None
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp != exhausted:
                key = int.from_bytes(heads[run][lcp:])
                other_key = int.from_bytes(heads[other_run][lcp:])
                loser_lcps[node] = width - ((key ^ other_key).bit_length() + 7 >> 3)
                if other_key < key:
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    for leaf in range(n_leaves):
        winner = sift_up(leaf)
    order, merged_lcps = [], []
    for _ in lcps:
        run, lcp = winner
        order.append(cursors[run])
        merged_lcps.append(lcp)
        cursors[run] += 1
        winner = sift_up(run)
    return np.array(order, np.int64), np.array(merged_lcps, np.int64)
