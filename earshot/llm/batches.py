"""Working on batches of texts inside a task, with Arrow and NumPy instead of a loop over words."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Text that a kernel takes at once. A longer text comes alone, and whole.
SLICE_BYTES = 2**20
ROW_BYTES = 64

WHITE_SPACE = b" \t\n\v\f\r"


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Make a column function of a kernel that maps texts to one value each. It sees null texts as empty.

    Results leave slice by slice, and freed memory goes back to the system, since workers outlive their tasks.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in slices(texts, pc.binary_length(texts), SLICE_BYTES):
                yield kernel(pc.fill_null(part, ""))
            pa.default_memory_pool().release_unused()

    return arrow_udf(apply, result_type)


def slices(values: pa.Array, sizes: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Cut an array into runs of rows whose ``sizes`` add up to about ``limit``. A null size counts as 0."""
    cuts = (
        np.flatnonzero(
            np.diff(
                np.cumsum(np.asarray(sizes.fill_null(0), np.int64) + ROW_BYTES) // limit
            )
        )
        + 1
    )
    for start, end in zip([0, *cuts], [*cuts, len(values)]):
        yield values[start:end]


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View texts as one run of UTF-8 bytes and the offsets between them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Undo ``to_bytes``, giving binary values."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Turn the lengths of consecutive runs into the offsets between them, from 0 to their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Give each element the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort integers and drop repeats, several times faster than ``np.unique`` does by hashing."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to 64 bits, alike in every process."""
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False), categorize=False)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts, in order, as ``ids`` into a ``vocabulary``, with ``offsets`` between the texts."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def count_where(self, flags: np.ndarray) -> np.ndarray:
        """Count in each text the words whose flag is set."""
        return np.diff(np.searchsorted(np.flatnonzero(flags), self.offsets))

    def distinct(
        self, codes: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """List the distinct pairs of text and word, sorted. ``codes`` first maps the vocabulary to 32-bit numbers."""
        values = self.ids if codes is None else codes.astype(np.int64)[self.ids]
        pairs = sorted_distinct(offsets_to_row_indices(self.offsets) << 32 | values)
        return pairs >> 32, pairs & (2**32 - 1)


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
    """Split texts at runs of the given ASCII characters."""
    data, bounds = to_bytes(texts)
    in_word = np.frombuffer(
        data.tobytes().translate(_build_word_byte_table(separators)), bool
    )
    starts = in_word.copy()
    starts[1:] &= ~in_word[:-1]
    text_starts = bounds[bounds < len(data)]
    starts[text_starts] = in_word[text_starts]

    letters = data[in_word]
    words = from_bytes(
        letters, np.append(np.flatnonzero(starts[in_word]), len(letters))
    ).dictionary_encode()
    offsets = np.searchsorted(np.flatnonzero(starts), bounds)
    return TokenizedTexts(
        words.dictionary.view(pa.large_string()), np.asarray(words.indices), offsets
    )


def _build_word_byte_table(separators: bytes) -> bytes:
    table = np.ones(256, np.uint8)
    table[list(separators)] = 0
    return table.tobytes()
