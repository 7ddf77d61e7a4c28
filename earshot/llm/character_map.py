"""SentencePiece character normalization rules (e.g. NFKC), implemented as a deterministic transducer."""

import numpy as np
import pyarrow as pa

from earshot.llm.batches import from_bytes, offsets_to_row_indices, to_bytes

# Bit masks for a double-array unit: the label (must equal the input byte), the final-state flag, and the value.
LABEL = 0x800000FF
FINAL = 0x100
VALUE = 0x7FFFFFFF

# Block size of the double array, in bytes.
BLOCK_BYTES = 1024


class CharacterMap:
    """Applies normalization rules using leftmost-longest matching.

    A model stores its rules as a double-array trie (Aoe, 1989), whose final states point into a buffer of
    null-terminated replacement strings.
    """

    def __init__(self, serialized: bytes) -> None:
        trie_size = int.from_bytes(serialized[:4], "little")
        if trie_size % BLOCK_BYTES or not 0 < trie_size < len(serialized) - 4:
            raise ValueError("the model's character map is damaged")
        self._units = np.frombuffer(serialized, "<u4", trie_size // 4, 4).astype(
            np.int64
        )
        self._bases = np.arange(len(self._units)) ^ (
            self._units >> 10 << (self._units >> 6 & 8)
        )
        replacements = serialized[4 + trie_size :].split(b"\0")
        self._replacements = pa.array(replacements, pa.large_binary())
        self._replacement_ends = np.cumsum(
            [len(replacement) + 1 for replacement in replacements]
        )

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalize non-null texts. Characters that match no rule are left unchanged."""
        data, offsets = to_bytes(texts)
        starts, ends, replacement_ids = self._longest_matches(data, offsets)
        selected = _select_non_overlapping_matches(starts, ends)
        bounds = np.unique(np.concatenate([offsets, starts[selected], ends[selected]]))
        indices = np.arange(len(bounds) - 1) + len(self._replacements)
        indices[np.searchsorted(bounds, starts[selected])] = replacement_ids[selected]
        out_data, out_offsets = to_bytes(
            pa.concat_arrays([self._replacements, from_bytes(data, bounds)]).take(
                indices
            )
        )
        return from_bytes(out_data, out_offsets[np.searchsorted(bounds, offsets)]).cast(
            pa.string()
        )

    def _longest_matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Traverse the trie from all bytes at once and return each longest match's start, end and replacement id."""
        ends = np.zeros(len(data), int)
        values = np.zeros(len(data), int)
        text_ends = offsets[1:][offsets_to_row_indices(offsets)]
        starts = np.arange(len(data))
        bases = self._bases[0]
        length = 0
        while len(starts):
            byte, length = data[starts + length], length + 1
            states = bases ^ byte
            has_transition = self._units[states] & LABEL == byte
            starts = starts[has_transition]
            states = states[has_transition]
            bases = self._bases[states]
            is_final = self._units[states] & FINAL > 0
            ends[starts[is_final]] = starts[is_final] + length
            values[starts[is_final]] = self._units[bases[is_final]] & VALUE
            has_next_byte = starts + length < text_ends[starts]
            starts = starts[has_next_byte]
            bases = bases[has_next_byte]
        starts = np.flatnonzero(ends)
        return (
            starts,
            ends[starts],
            np.searchsorted(self._replacement_ends, values[starts], "right"),
        )


def _select_non_overlapping_matches(starts: np.ndarray, ends: np.ndarray) -> list[int]:
    """Return the indices of non-overlapping matches, selected greedily from left to right."""
    selected, last_end = [], 0
    for index, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
        if start >= last_end:
            selected.append(index)
            last_end = end
    return selected
