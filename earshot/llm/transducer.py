"""A SentencePiece model as a cascade of weighted finite-state transducers over the tropical semiring.

- The *normalizer* is deterministic and unweighted: it applies the model's character map, normalizes spaces
  and adds the leading space.
- The *lexicon* is a trie that consumes bytes and emits a piece at each final state. It also has a fallback
  arc for every byte, which costs more than any piece that could replace it.
- For a BPE model, the *merge-order* transducer tracks the previous piece. Its arc to the next has zero cost if BPE
  allows the two to be adjacent and infinite cost otherwise. A unigram model uses negated piece scores instead.

Composition with the input is lazy, one byte at a time, and vectorized across inputs. The shortest path
matches the model's own encoding.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from earshot.llm.batches import from_bytes, lengths_to_offsets, to_bytes
from earshot.llm.character_map import CharacterMap
from earshot.llm.merge_order import MergeOrder
from earshot.llm.piece_model import Piece, PieceKind, PieceModel

# SentencePiece's space symbol, surface text for the unknown piece, and penalty for an unknown character.
SPACE = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0

# The merge-order state at the start and after a fallback byte. Any piece may follow it.
NO_PIECE = -1

# Cache size for computed merge-order arcs. A prime distributes the pairs evenly across slots.
ARC_CACHE_SLOTS = 2_097_143


class PieceTransducer:
    """Encodes and decodes Arrow arrays. Its size depends only on the vocabulary."""

    def __init__(self, model: PieceModel) -> None:
        self._character_map = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        self._rewrites = (
            [("^ +", ""), (" +", " "), (f"[ {SPACE}]+$", "")]
            if model.trims_spaces
            else []
        )
        self._prefix = " " if model.adds_prefix else ""
        surfaces = [_surface_bytes(piece) for piece in model.pieces]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        drops_prefix = model.adds_prefix or model.trims_spaces
        self._may_hold_prefix = np.array(
            [drops_prefix and piece.text.startswith(SPACE) for piece in model.pieces]
        )

        kinds, scores = (
            np.array([getattr(piece, name) for piece in model.pieces])
            for name in ("kind", "score")
        )
        ids = {
            model.pieces[piece].text: piece
            for piece in np.flatnonzero(kinds == PieceKind.NORMAL).tolist()
        }
        self._byte_pieces = np.array(
            sorted(np.flatnonzero(kinds == PieceKind.BYTE), key=surfaces.__getitem__)
        )
        self._order = MergeOrder(ids, scores) if model.is_bpe else None
        self._piece_weights = -scores
        fallback_cost = (
            1.0
            if model.is_bpe
            else UNKNOWN_PENALTY - scores[kinds == PieceKind.NORMAL].min()
        )
        self._byte_weights = fallback_cost * _is_utf8_start_byte(np.arange(256))
        self._arc_cache = None
        reachable_ids = self._order.buildable if model.is_bpe else ids.values()
        self._compile_lexicon({piece: surfaces[piece] for piece in reachable_ids})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's piece ids. Split at boundaries no piece can span and encode each distinct segment once."""
        data, offsets = to_bytes(self.normalize(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = from_bytes(data, boundaries).dictionary_encode()
        paths = self._shortest_paths(*to_bytes(segments.dictionary)).take(
            segments.indices
        )
        return pa.ListArray.from_arrays(
            np.asarray(paths.offsets)[np.searchsorted(boundaries, offsets)],
            paths.values,
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode piece ids to text. Invalid UTF-8 becomes U+FFFD; a null or out-of-range id raises ``ValueError``."""
        pieces = pc.list_flatten(id_lists)
        counts = np.asarray(pc.fill_null(pc.list_value_length(id_lists), 0))
        ids = np.asarray(pc.fill_null(pieces, -1))
        if ((ids < 0) | (ids >= len(self._surfaces))).any():
            raise ValueError(f"piece ids must be from 0 to {len(self._surfaces) - 1}")
        data, piece_offsets = to_bytes(self._surfaces.take(pieces))
        offsets = piece_offsets[lengths_to_offsets(counts)]
        first_nonempty = np.searchsorted(piece_offsets, offsets[:-1], "right") - 1
        has_prefix = np.append(self._may_hold_prefix[ids], False)[first_nonempty]
        spans = zip(offsets[:-1] + has_prefix, offsets[1:])
        return pa.array(
            [str(data[start:end], "utf-8", "replace") for start, end in spans],
            pa.string(),
        )

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the normalizer. Spaces are not escaped, since the lexicon stores pieces with literal spaces."""
        normalized = (
            texts if self._character_map is None else self._character_map.apply(texts)
        )
        for pattern, replacement in self._rewrites:
            normalized = pc.replace_substring_regex(normalized, pattern, replacement)
        normalized = pc.replace_substring(normalized, SPACE, " ")
        # Unless spaces are trimmed, a text that the character map deletes entirely still gets the leading space.
        is_blank = pc.equal(normalized if self._rewrites else texts, "")
        return pc.if_else(
            is_blank,
            normalized,
            pc.binary_replace_slice(normalized, 0, 0, self._prefix),
        )

    def _compile_lexicon(self, surfaces: dict[int, bytes]) -> None:
        """Build the trie. State 0 is the root, and arc n, keyed by state * 256 + byte, leads to state n + 1."""
        arcs, outputs = {}, {}
        self._can_cut = np.tile(_is_utf8_start_byte(np.arange(256)), 256)
        for piece, surface in surfaces.items():
            state = 0
            for byte in surface:
                state = arcs.setdefault(state * 256 + byte, len(arcs) + 1)
            outputs[state] = piece
        self._can_cut[
            [
                left * 256 + right
                for text in surfaces.values()
                for left, right in zip(text, text[1:])
            ]
        ] = False
        self._arcs, self._outputs = pd.Index(np.fromiter(arcs, np.int64)), np.full(
            len(arcs) + 1, NO_PIECE
        )
        self._outputs[list(outputs)] = list(outputs.values())

    def _shortest_paths(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Relax the arcs of all inputs in topological order, then backtrack to recover the best paths.

        The nodes of input i start at offsets[i] + i, one per byte offset. Each node stores only its best
        last piece. This is exact, since every prefix of an encoding is the encoding of that prefix.
        """
        node_offsets = offsets + np.arange(len(offsets))
        is_end = np.zeros(node_offsets[-1], bool)
        is_end[node_offsets[1:] - 1] = True
        next_byte = np.zeros(len(is_end), np.uint8)
        next_byte[~is_end] = data
        distance = np.zeros(len(is_end))
        last_piece = np.full(len(is_end), NO_PIECE)
        parent = np.arange(len(is_end)) - 1
        parent[node_offsets[:-1]] = -1

        # Each active trie traversal began at input node ``start`` and has advanced to node ``pos``.
        frontier = node_offsets[:-1]
        start = node_offsets[:0]
        pos = node_offsets[:0]
        state = node_offsets[:0]
        while len(frontier):
            distance[frontier + 1] = (
                distance[frontier] + self._byte_weights[next_byte[frontier]]
            )
            start = np.append(start, frontier)
            pos = np.append(pos, frontier)
            state = np.append(state, np.zeros_like(frontier))
            state = self._arcs.get_indexer(state * 256 + next_byte[pos]) + 1
            pos = pos + 1

            matched = np.flatnonzero(self._outputs[state] != NO_PIECE)
            piece = self._outputs[state[matched]]
            source = start[matched]
            target = pos[matched]
            cost = distance[source] + self._weights(last_piece[source], piece)
            np.minimum.at(distance, target, cost)
            best = np.flatnonzero(cost == distance[target])
            np.minimum.at(parent, target[best], source[best])
            best = best[source[best] == parent[target[best]]]
            last_piece[target[best]] = piece[best]

            active = np.flatnonzero((state > 0) & ~is_end[pos])
            frontier = (frontier + 1)[~is_end[frontier + 1]]
            start = start[active]
            pos = pos[active]
            state = state[active]

        on_path = np.zeros(len(is_end), bool)
        nodes = node_offsets[1:] - 1
        while len(nodes):
            on_path[nodes], nodes = True, parent[nodes]
            nodes = nodes[parent[nodes] >= 0]
        nodes = np.flatnonzero(on_path)
        pieces = np.where(
            last_piece[nodes] == NO_PIECE,
            self._byte_pieces[next_byte[nodes - 1]],
            last_piece[nodes],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(nodes, node_offsets).astype(np.int32),
            pieces.astype(np.int32),
        )

    def _weights(self, previous: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Return the weights of arcs that emit ``piece`` after ``previous``. Merge-order arcs are cached on first use."""
        if self._order is None:
            return self._piece_weights[piece]
        if self._arc_cache is None:
            self._arc_cache = np.full(ARC_CACHE_SLOTS, -1)
        arcs = (previous + 1) * len(self._surfaces) + piece
        entries = self._arc_cache[arcs % ARC_CACHE_SLOTS]
        misses = np.flatnonzero(entries >> 1 != arcs)
        if len(misses):
            is_allowed = (previous[misses] == NO_PIECE) | self._order.allows(
                previous[misses], piece[misses]
            )
            entries[misses] = self._arc_cache[arcs[misses] % ARC_CACHE_SLOTS] = (
                arcs[misses] << 1 | is_allowed
            )
        return np.where(entries & 1, 0.0, np.inf)


def _surface_bytes(piece: Piece) -> bytes:
    if piece.kind == PieceKind.BYTE:
        return bytes([int(piece.text.strip("<>"), 16)])
    special_surfaces = {PieceKind.UNKNOWN: UNKNOWN_TEXT, PieceKind.CONTROL: ""}
    return special_surfaces.get(piece.kind, piece.text.replace(SPACE, " ")).encode()


def _is_utf8_start_byte(byte: np.ndarray) -> np.ndarray:
    return byte & 0xC0 != 0x80
