"""Determine which pieces can be adjacent in a byte-pair encoding (BPE).

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is the encoding of
its own text (see Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024).
BPE is therefore a finite-state constraint whose state is the last piece.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np

# Sentinel rank used when no merge applies.
NO_MERGE_RANK = np.iinfo(np.int32).max


class MergeOrder:
    """The sequence of merges that builds each piece from its characters.

    ``buildable`` holds the ids of the pieces that BPE can produce.
    """

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray) -> None:
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        rank_by_text = {text: ranks[piece_id] for text, piece_id in ids.items()}
        self._size, self.buildable = len(scores), set()
        self._first_step, steps, rank_by_pair = (
            np.zeros(len(scores), np.int64),
            [],
            {self._size**2: NO_MERGE_RANK},
        )
        for text, piece_id in ids.items():
            for split in range(1, len(text)):
                if text[:split] in ids and text[split:] in ids:
                    rank_by_pair[ids[text[:split]] * self._size + ids[text[split:]]] = (
                        rank_by_text[text]
                    )
            if history := _trace_merges(text, rank_by_text):
                self.buildable.add(piece_id)
                self._first_step[piece_id] = len(steps)
                steps += [(ids[head], ids[tail], rank) for head, tail, rank in history]
        self._heads, self._tails, self._next_ranks = (
            np.array(steps, np.int32).reshape(-1, 3).T.copy()
        )
        self._joined_pairs, self._join_ranks = np.array(
            sorted(rank_by_pair.items())
        ).T.copy()

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay merges in rank order and return a mask of the piece pairs with no merge across their boundary."""
        allowed = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self._first_step[left]
        right = self._first_step[right]
        while len(pending):
            pair_key = (
                self._tails[left].astype(np.int64) * self._size + self._heads[right]
            )
            pair_index = np.searchsorted(self._joined_pairs, pair_key)
            boundary_rank = np.where(
                self._joined_pairs[pair_index] == pair_key,
                self._join_ranks[pair_index],
                NO_MERGE_RANK,
            )
            left_rank = self._next_ranks[left]
            right_rank = self._next_ranks[right]
            # Break rank ties in favor of the leftmost merge.
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            left_first = left_rank <= right_rank
            allowed[pending[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.minimum(left_rank, right_rank) < NO_MERGE_RANK
            )
            pending = pending[active]
            left = (left + left_first)[active]
            right = (right + ~left_first)[active]
        return allowed


def _trace_merges(
    text: str, rank_by_text: Mapping[str, int]
) -> list[tuple[str, str, int]]:
    """Return (first part, last part, next merge rank) for each merge step, or [] if BPE cannot build the piece."""
    parts, steps = list(text), []
    if not rank_by_text.keys() >= set(parts):
        return []
    while len(parts) > 1:
        rank, i = min(
            (rank_by_text.get(left + right, NO_MERGE_RANK), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank == NO_MERGE_RANK:
            return []
        steps.append((parts[0], parts[-1], rank))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [*steps, (text, text, NO_MERGE_RANK)]
