"""Per-block computation for one step of WARP training.

A block *owns* the state of its users and its pool. It replicates the weights that other blocks need, trains,
and sends each row to the next owner in its ``route``. A vector with no replicas is updated locally. For the
others, each block sends gradient sums keyed by row ID (``ticket``), and the next owner applies the update.

The sums cover the gradients (``push``) and their squares. The latter are delta-encoded in ``excess`` against the
bit pattern of ``push`` squared. This is lossless, and the delta is near zero for the many vectors with one gradient.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earshot.functions.arrow import (
    from_matrix,
    lookup_indices,
    release_unused_memory,
    to_matrix,
)
from earshot.models.parcels import ROWS_KIND, unpack_messages, pack_messages
from earshot.models.settings import WarpConfig

ENTITY_KEY_COLUMNS = ["side", "key"]
STATE_COLUMNS = [*ENTITY_KEY_COLUMNS, "weights", "squares", "n_pairs"]

# Number of pairs whose negative samples a task scores at once.
PAIR_BATCH_SIZE = 4096

# Message kinds and their columns.
STATE = "state"
REQUESTS = "requests"
LOANS = "loans"
LENT = "lent"
SUMS = "sums"
MESSAGE_COLUMNS = {
    ROWS_KIND: ["user", "recording", "trains"],
    STATE: [*STATE_COLUMNS, "route", "is_heavy", "has_moved", "ticket"],
    REQUESTS: ["key", "borrower"],
    LOANS: [*ENTITY_KEY_COLUMNS, "weights", "ticket", "onward", "in_pool", "is_lent"],
    LENT: ["ticket"],
    SUMS: ["ticket", "push", "excess"],
}


@dataclass(frozen=True)
class TrainingStep:
    """Step ``number`` of an epoch, after which each row is sent to the block at index ``leg`` of its route."""

    setting: WarpConfig
    key_type: pa.DataType
    n_recordings: int
    n_pools: int
    n_blocks: int
    epoch: int
    number: int
    leg: int
    only_moved: bool

    def lend(self, requests: pa.Table, state_messages: pa.Table) -> pa.Table:
        """Replicate the requested weights, and those of skewed users and the pool, to the blocks that need them."""
        block = _get_block_id(requests, state_messages)
        state = self._receive(state_messages)
        requested = self._open(requests, REQUESTS)
        pool_indices, skewed_indices = (
            np.flatnonzero(np.asarray(state[name], bool))
            for name in ("in_pool", "is_heavy")
        )
        peers = np.delete(np.arange(self.n_blocks), block)
        stride = max(1, len(state))
        requested_indices = pool_indices[
            lookup_indices(requested["key"], state["key"].take(pool_indices))
        ]
        flat_indices = [
            np.asarray(requested["borrower"], np.int64) * stride + requested_indices,
            np.add.outer(
                peers[peers % self.n_pools == block] * stride, pool_indices
            ).ravel(),
            np.add.outer(
                peers[peers // self.n_pools == block // self.n_pools] * stride,
                skewed_indices,
            ).ravel(),
        ]
        destinations, row_indices = np.divmod(
            np.unique(np.concatenate(flat_indices)), stride
        )
        replicas = state.drop_columns(["squares", "n_pairs", "route"]).take(row_indices)
        in_pool = np.asarray(replicas["in_pool"], bool) & (
            destinations % self.n_pools == block
        )
        replicas = _with_columns(
            replicas, in_pool=in_pool, is_lent=np.ones(len(replicas), bool)
        )
        replicated_ids = state.select(["ticket"]).take(np.unique(row_indices))
        return pa.concat_tables(
            [
                _build_messages(replicas, destinations, LOANS),
                _build_messages(
                    replicated_ids, np.full(len(replicated_ids), block), LENT
                ),
            ]
        )

    def train(self, messages: pa.Table, state_messages: pa.Table) -> pa.Table:
        """Train on the block's pairs, then send the state and replicated vectors' gradient sums to their next owners."""
        rng = np.random.default_rng(
            [
                self.setting.seed,
                self.epoch,
                self.number,
                _get_block_id(messages, state_messages),
            ]
        )
        state = self._receive(state_messages)
        state = _with_columns(
            state,
            is_lent=pc.is_in(state["ticket"], self._open(messages, LENT)["ticket"]),
        )
        local_sums, outgoing_sums = self._sum(state, messages, rng)
        state = _apply_adagrad_step(state, local_sums, self.setting)
        if self.only_moved:
            state = state.filter(pc.or_(state["has_moved"], state["is_lent"]))
        return pa.concat_tables(
            [_build_messages(state, state["onward"], STATE), outgoing_sums]
        )

    def finish(self, state_messages: pa.Table) -> pa.Table:
        """Apply the last step's pending gradient sums and return the state rows."""
        state = _apply_adagrad_step(
            self._open(state_messages, STATE),
            self._open(state_messages, SUMS),
            self.setting,
        )
        return (state.filter(state["has_moved"]) if self.only_moved else state).select(
            STATE_COLUMNS
        )

    def _sum(
        self, state: pa.Table, messages: pa.Table, rng: np.random.Generator
    ) -> tuple[pa.Table, pa.Table]:
        """Return the gradient sums of local-only vectors, and those of replicated vectors packed as messages."""
        vectors = pa.concat_tables(
            [state.select(MESSAGE_COLUMNS[LOANS]), self._open(messages, LOANS)]
        )
        # Sort the block's input so that a task retry draws the same samples.
        order = np.asarray(
            pc.sort_indices(vectors, [("side", "descending"), ("key", "ascending")])
        )
        weights = to_matrix(vectors["weights"], self.setting.n_factors + 1, np.float32)[
            order
        ]
        vectors = vectors.drop_columns("weights").take(order)
        release_unused_memory()
        violations = _sample_margin_violations(
            self._open(messages, ROWS_KIND),
            vectors,
            weights,
            self.setting.max_draws,
            rng,
        )
        is_replicated = np.asarray(vectors["is_lent"], bool)
        routing = vectors.select(["ticket", "onward"])
        local_sums, outgoing_sums = (
            _sum_gradients(violations, weights, routing, mask, self.n_recordings)
            for mask in (~is_replicated, is_replicated)
        )
        return local_sums, _build_messages(outgoing_sums, outgoing_sums["onward"], SUMS)

    def _receive(self, state_messages: pa.Table) -> pa.Table:
        """Apply the previous step's gradient sums and assign each row a new ID (``ticket``), unique across blocks."""
        sorted_state = self._open(state_messages, STATE).sort_by(
            [(name, "ascending") for name in ENTITY_KEY_COLUMNS]
        )
        state = _apply_adagrad_step(
            sorted_state, self._open(state_messages, SUMS), self.setting
        )
        row_ids = np.arange(len(state)) + (
            _get_block_id(state_messages) << 32 if len(state_messages) else 0
        )
        next_blocks = np.asarray(pc.list_element(state["route"], self.leg), np.int32)
        return _with_columns(
            state,
            ticket=row_ids,
            onward=next_blocks,
            in_pool=pc.equal(state["side"], "recording"),
        )

    def _open(self, messages: pa.Table, kind: str) -> pa.Table:
        types = {"side": pa.string(), "onward": pa.int32(), "borrower": pa.int32()}
        types |= dict.fromkeys(("ticket", "n_pairs"), pa.int64())
        types |= dict.fromkeys(("key", "user", "recording"), self.key_type)
        types |= dict.fromkeys(("weights", "squares", "push"), pa.list_(pa.float32()))
        types |= dict.fromkeys(("route", "excess"), pa.list_(pa.int32()))
        types |= dict.fromkeys(
            ("trains", "is_heavy", "has_moved", "in_pool", "is_lent"), pa.bool_()
        )
        release_unused_memory()
        return unpack_messages(
            messages,
            kind,
            pa.schema({name: types[name] for name in MESSAGE_COLUMNS[kind]}),
        )


def _get_block_id(*tables: pa.Table) -> int:
    return next(table["block"][0].as_py() for table in tables if len(table))


def _build_messages(
    table: pa.Table, destinations: np.ndarray | pa.ChunkedArray, kind: str
) -> pa.Table:
    return pack_messages(table.select(MESSAGE_COLUMNS[kind]), destinations, kind)


def _with_columns(
    table: pa.Table, **columns: np.ndarray | pa.Array | pa.ChunkedArray
) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)


def _apply_adagrad_step(
    state: pa.Table, sums: pa.Table, setting: WarpConfig
) -> pa.Table:
    """Apply an Adagrad update, damped by asinh.

    The undamped update grows with the square root of a vector's pair count and would overshoot on large data.
    The damped update grows logarithmically and, unlike clipping, preserves the order of popular recordings.
    """
    if not len(sums):
        return state
    release_unused_memory()
    width = setting.n_factors + 1
    is_updated = np.array(state["has_moved"], bool)
    indices, inverse = np.unique(
        lookup_indices(sums["ticket"], state["ticket"]), return_inverse=True
    )
    weights, squared_grads = (
        to_matrix(state[name], width, np.float32) for name in ("weights", "squares")
    )
    gradients = to_matrix(sums["push"], width, np.float32)
    bit_deltas = to_matrix(sums["excess"], width, np.int32)
    for factor, (gradient, bit_delta) in enumerate(zip(gradients.T, bit_deltas.T)):
        squared_grad_sums = (np.square(gradient).view(np.int32) + bit_delta).view(
            np.float32
        )
        accumulated = squared_grads[indices, factor] + np.bincount(
            inverse, squared_grad_sums
        )
        update = setting.learning_rate * np.arcsinh(
            np.bincount(inverse, gradient) / np.sqrt(accumulated)
        )
        weights[indices, factor], squared_grads[indices, factor] = (
            weights[indices, factor] + update,
            accumulated,
        )
    is_updated[indices] = True
    return _with_columns(
        state,
        weights=from_matrix(weights),
        squares=from_matrix(squared_grads),
        has_moved=is_updated,
    )


def _sample_margin_violations(
    pairs: pa.Table,
    vectors: pa.Table,
    weights: np.ndarray,
    max_draws: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Find the first sampled negative, if any, that violates the margin for each training pair.

    Each result column holds the user, positive and negative indices, and the number of draws.
    """
    n_users = pc.sum(pc.equal(vectors["side"], "user"), min_count=0).as_py()
    user_indices = lookup_indices(pairs["user"], vectors["key"][:n_users]).astype(
        np.int64
    )
    pair_ids = (
        user_indices * len(vectors)
        + n_users
        + lookup_indices(pairs["recording"], vectors["key"][n_users:])
    )
    observed_ids = np.append(np.sort(pair_ids), len(vectors) ** 2)
    train_ids = np.sort(pair_ids[np.asarray(pairs["trains"], bool)])
    pool_indices = np.flatnonzero(np.asarray(vectors["in_pool"], bool))
    violations = [np.empty((4, 0), np.int32)]
    release_unused_memory()
    for start in range(0, len(train_ids) if len(pool_indices) else 0, PAIR_BATCH_SIZE):
        users, positives = np.divmod(
            train_ids[start : start + PAIR_BATCH_SIZE], len(vectors)
        )
        candidates = rng.choice(pool_indices, (len(users), max_draws))
        sampled_ids = users[:, None] * len(vectors) + candidates
        is_negative = (
            observed_ids[np.searchsorted(observed_ids, sampled_ids)] != sampled_ids
        )
        user_weights, positive_weights = (
            weights[indices].astype(np.float64) for indices in (users, positives)
        )
        violates_margin = is_negative & (
            np.einsum(
                "pf,pdf->pd",
                user_weights,
                positive_weights[:, None] - weights[candidates],
            )
            < 1
        )
        violating = np.flatnonzero(violates_margin.any(axis=1))
        first_draw = violates_margin[violating].argmax(axis=1)
        violations.append(
            np.array(
                [
                    users[violating],
                    positives[violating],
                    candidates[violating, first_draw],
                    first_draw + 1,
                ],
                np.int32,
            )
        )
    return np.hstack(violations)


def _sum_gradients(
    violations: np.ndarray,
    weights: np.ndarray,
    routing: pa.Table,
    mask: np.ndarray,
    n_recordings: int,
) -> pa.Table:
    """Return the ``routing`` columns and gradient sums of the vectors in ``mask`` that have a nonzero gradient.

    Only one factor at a time is held in double precision.
    """
    users, positives, negatives, n_draws = violations
    # Needing d draws suggests that 1/d of the catalog violates the margin. The log approximates that rank's harmonic number.
    rank_weights = np.log1p((n_recordings - 1) / n_draws)
    entity_indices = np.concatenate([users, positives, negatives])
    indices = np.flatnonzero(
        mask & (np.bincount(entity_indices, minlength=len(weights)) > 0)
    )
    grad_sums, squared_grad_sums = (
        np.empty((len(indices), weights.shape[1]), np.float32) for _ in range(2)
    )
    for factor, column in enumerate(weights.T):
        values = column.astype(np.float64)
        is_bias = factor == weights.shape[1] - 1
        user_grads = (
            np.zeros(len(users))
            if is_bias
            else rank_weights * (values[positives] - values[negatives])
        )
        positive_grads = rank_weights * values[users]
        gradients = np.concatenate([user_grads, positive_grads, -positive_grads])
        grad_sums[:, factor] = np.bincount(entity_indices, gradients)[indices]
        squared_grad_sums[:, factor] = np.bincount(
            entity_indices, np.square(gradients, out=gradients)
        )[indices]
    has_gradient = squared_grad_sums.any(axis=1)
    bit_deltas = squared_grad_sums.view(np.int32)
    bit_deltas -= np.square(grad_sums).view(np.int32)
    sums = _with_columns(
        routing.take(indices),
        push=from_matrix(grad_sums),
        excess=from_matrix(bit_deltas),
    )
    return sums if has_gradient.all() else sums.filter(has_gradient)
