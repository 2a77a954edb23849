"""A run-length index over passages: which earlier passage has the same ``span`` bytes?

The index is a Burrows-Wheeler transform whose suffixes are ordered by their first ``span``
symbols, then by place in the text.  Runs of equal symbols are kept as one entry each, with a
sample: the passage of the run's first suffix.  Where passages repeat each other, there are
few runs.  A passage is streamed through the index from its end: each byte moves a suffix
interval, whose first run is all that needs following, and once ``span`` bytes match, its
sample names the first passage that has them.
"""

from __future__ import annotations

import numpy as np

from seriesflow.llm.suffixes import ranked, suffix_order

END = 1


class RunIndex:
    """The index of ``passages`` (bytes joined, with their lengths), of which earlier ones own what they share."""

    def __init__(self, joined: bytes, lengths: np.ndarray, span: int) -> None:
        self.span, self.lengths = span, lengths
        self.starts = np.cumsum(lengths + 1) - lengths - 1
        owner = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths + 1)
        self.text = np.full(len(owner), END, dtype=np.int64)
        place = np.arange(len(joined)) + np.repeat(np.arange(len(lengths)), lengths)
        self.text[place] = np.frombuffer(joined, dtype=np.uint8).astype(np.int64) + END + 1
        bits = int(self.text.max(initial=END)).bit_length()
        shorter = suffix_order(self.text, span - 1)[1]
        last = np.zeros_like(shorter)
        last[:1 - span] = self.text[span - 1:]
        order, ranks = ranked(shorter << bits | last, bits + len(shorter).bit_length())
        ranks, before = ranks[order], self.text[order - 1]
        fresh = np.r_[True, ranks[1:] != ranks[:-1]]
        self.rows = np.flatnonzero(fresh | np.r_[True, before[1:] != before[:-1]])
        symbols = before[self.rows]
        self.samples = owner[order[self.rows]]
        shorter = shorter[order[self.rows]]
        # The first run of those that share all but the last symbol: where a match goes on once that is let go.
        opening = np.flatnonzero(np.r_[True, shorter[1:] != shorter[:-1]])
        self.shortened = np.repeat(opening, np.diff(np.r_[opening, len(shorter)]))
        by_symbol = ranked(symbols, bits)[0]
        self.symbols, self.ranked = symbols, symbols[by_symbol] * len(symbols) + by_symbol
        sizes = np.diff(np.r_[self.rows, len(self.text)])[by_symbol]
        # The run that holds the first suffix that a symbol in front of a run leads to.
        self.leads_to = np.searchsorted(self.rows, np.r_[0, np.cumsum(sizes)])
        self.from_own = np.empty_like(by_symbol)
        self.from_own[by_symbol] = self.leads_to[:-1]

    def step(self, run: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The first run of the suffixes that ``symbol`` makes of those from ``run`` on.

        Mostly the run itself has the symbol; only for others is the next one with it searched.
        """
        after = self.from_own[run]
        other = np.flatnonzero(self.symbols[run] != symbol)
        after[other] = self.leads_to[np.searchsorted(self.ranked, symbol[other] * len(self.rows) + run[other])]
        return after

    def first_owners(self) -> np.ndarray:
        """For each place in ``text``: the first passage with the ``span`` bytes that start there; -1 near ends.

        Every passage is in the index, so each step finds a match.
        """
        owners = np.full(len(self.text), -1, dtype=np.int32)
        longest = np.argsort(-self.lengths, kind="stable")
        at = (self.starts + self.lengths)[longest]
        going = np.searchsorted(-self.lengths[longest], -np.arange(1, self.lengths.max(initial=0) + 1), side="right")
        run = np.zeros(len(at), dtype=np.int64)
        for step, active in enumerate(going):
            at, run = at[:active] - 1, run[:active]
            run = self.step(run, self.text[at])
            if step + 1 >= self.span:
                owners[at] = self.samples[run]
                run = self.shortened[run]
        return owners
