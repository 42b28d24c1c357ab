"""Column-wise construction of a multi-string Burrows-Wheeler transform (BWT) and its LCP array.

Implements the algorithm of Bauer, Cox and Rosone (2013), with the longest common prefix (LCP)
extension of Cox, Garofalo, Rosone and Sciortino (2016). Each iteration prepends one symbol to every
string and inserts the new suffixes in sorted order. Suffixes are never compared directly: their
positions and LCP values are derived from the transform itself.
"""

from dataclasses import dataclass

import numpy as np

# Sentinel that pads short strings and precedes complete ones. UTF-8 never uses this byte.
NO_SYMBOL = 0xFF


@dataclass
class CollectionTransform:
    """Sorted suffixes of strings of up to 255 symbols. Row ``i`` is string ``i``'s empty suffix.

    For each row, ``symbols`` holds the symbol preceding the suffix (the BWT), and ``common`` the
    LCP length with the previous row. ``heads`` holds the row of each string's longest suffix.
    """

    symbols: np.ndarray
    common: np.ndarray
    heads: np.ndarray

    @classmethod
    def of_empty_strings(cls, n_strings: int) -> "CollectionTransform":
        """Create the initial state, in which every string is empty."""
        symbols = np.full(n_strings, NO_SYMBOL, np.uint8)
        return cls(symbols, np.zeros(n_strings, np.uint8), np.arange(n_strings))

    def prepend(self, column: np.ndarray) -> None:
        """Prepend one symbol to each string. Strings that are still empty may get ``NO_SYMBOL``."""
        active = np.flatnonzero(column != NO_SYMBOL)
        active = active[
            np.argsort(column[active].astype(np.int64) << 32 | self.heads[active])
        ]
        rows = self.heads[active]
        new_symbols = column[active]
        self.symbols[rows] = new_symbols

        # LF mapping: the k-th symbol in sorted order starts the k-th non-empty suffix.
        symbol_order = np.argsort(self.symbols, kind="stable")
        is_head = np.zeros(len(symbol_order), bool)
        is_head[rows] = True
        ranks = np.flatnonzero(is_head.take(symbol_order, mode="clip"))
        prev_rows, next_rows = (
            symbol_order.take(ranks + step, mode="clip") for step in (-1, 1)
        )
        prev_lcp = self._extended_prefix(prev_rows, rows)
        next_lcp = self._extended_prefix(rows, next_rows)

        new_rows = ranks + len(self.heads)
        is_existing = np.ones(len(symbol_order) + len(new_rows), bool)
        is_existing[new_rows] = False
        symbols = np.full(len(is_existing), NO_SYMBOL, np.uint8)
        symbols[is_existing] = self.symbols
        lcp = np.zeros(len(is_existing) + 1, np.uint8)
        lcp[:-1][is_existing] = self.common
        lcp[new_rows], lcp[new_rows + 1] = prev_lcp, next_lcp
        self.symbols, self.common, self.heads[active] = symbols, lcp[:-1], new_rows

    def suffix_rows(self, n_offsets: int) -> np.ndarray:
        """Return the row of each string's suffix at offsets 0, 1, ...; -1 past the string's end."""
        n_strings = len(self.heads)
        symbol_order = np.argsort(self.symbols, kind="stable")[
            : len(self.symbols) - n_strings
        ]
        next_suffix_row = np.concatenate([np.full(n_strings, -1), symbol_order, [-1]])
        rows = [self.heads]
        for _ in range(n_offsets - 1):
            rows.append(next_suffix_row[rows[-1]])
        return np.stack(rows, axis=1)

    def _extended_prefix(
        self, start_rows: np.ndarray, end_rows: np.ndarray
    ) -> np.ndarray:
        """Compute the LCP length of each pair of suffixes after prepending their BWT symbols."""
        lcp = np.zeros(len(start_rows), np.uint8)
        same_symbol = (self.symbols[start_rows] == self.symbols[end_rows]) & (
            start_rows < end_rows
        )
        lcp[same_symbol] = self.common[end_rows[same_symbol]] + 1
        # In reverse order, the gaps between the queried ranges are empty and cost reduceat nothing.
        non_adjacent = np.flatnonzero(
            same_symbol & (end_rows - start_rows > 1) & (lcp > 1)
        )[::-1]
        if len(non_adjacent):
            bounds = np.stack(
                [start_rows[non_adjacent] + 1, end_rows[non_adjacent]], axis=1
            ).ravel()
            range_min = np.minimum.reduceat(self.common, bounds)[::2]
            lcp[non_adjacent] = np.minimum(lcp[non_adjacent], range_min + 1)
        return lcp
