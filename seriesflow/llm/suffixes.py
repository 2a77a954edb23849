"""Order the suffixes of a text held as an array of numbers."""

from __future__ import annotations

import numpy as np


def ranked(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``(order, ranks)`` of numbers below ``2 ** bits``: equal ones share a rank, from 1, and stay in order.

    Where key and place fit in 63 bits they are sorted as one number, which is much faster.
    """
    place_bits = len(keys).bit_length()
    if bits + place_bits <= 63:
        both = np.sort(keys << place_bits | np.arange(len(keys)))
        order, found = both & (1 << place_bits) - 1, both >> place_bits
    else:
        order = np.argsort(keys, kind="stable")
        found = keys[order]
    ranks = np.empty(len(keys), dtype=np.int64)
    ranks[order] = np.cumsum(np.r_[True, found[1:] != found[:-1]][:len(keys)])
    return order, ranks


def suffix_order(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """``(order, ranks)`` of the suffixes that start at each place, compared over their first ``depth`` symbols.

    Suffixes that agree so far share a rank and stay in order; a suffix that ends sooner comes before its
    extensions.  Symbols must be positive.  The compared length doubles with every step.
    """
    rank, width = symbols.astype(np.int64), 1
    bits, place_bits = int(rank.max(initial=1)).bit_length(), len(rank).bit_length()
    while width < depth:
        if 2 * bits > max(63 - place_bits, 2 * place_bits):
            rank, bits = ranked(rank, bits)[1], place_bits
        step = min(width, depth - width)
        later = np.zeros_like(rank)
        later[:-step] = rank[step:]
        rank = rank << bits | later
        width, bits = width + step, 2 * bits
    return ranked(rank, bits)
