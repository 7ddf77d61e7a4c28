"""Matrix factorization with the WARP ranking loss (Weston, Bengio and Usunier, "WSABIE", IJCAI 2011).

For each positive pair, negative recordings are sampled until one scores within a margin of 1 of the
positive. The fewer samples that takes, the worse the positive's estimated rank, and the larger the
gradient. A score is a dot product plus the recording bias; a user bias would cancel out.

Training is synchronous. Each step selects a mini-batch of pairs by hash, sums their gradients at the same
weights, and then updates every vector once. The sums do not depend on partitioning, so any number of
blocks trains the same model, up to sampling noise. A block owns a fixed set of users and, in each step,
a new negative sampling *pool*; together the pools cover the whole catalog. Between epochs, the *state*
is a table of ``side``, ``key``, ``weights`` (the factors, then the bias, or a constant 1 for users) and
``squares`` (Adagrad's accumulated squared gradients). An ``n_pairs`` column is preserved if present.
Within an epoch, the state is passed directly between blocks; see ``earshot.models.warp_steps``.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    count,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type

from earshot.columns import item_column
from earshot.functions.hashing import hash_bucket, random_vector
from earshot.models.blocks import (
    apply_to_blocks,
    block_capacity,
    group_by_block,
    count_blocks,
    sql_type,
)
from earshot.models.factors import FactorModel
from earshot.models.parcels import MESSAGE_SCHEMA, to_messages
from earshot.models.settings import WarpConfig
from earshot.models.warp_steps import ENTITY_KEY_COLUMNS, REQUESTS, STATE, TrainingStep
from earshot.operators.skew import find_skewed_keys, isin_null_safe
from earshot.session import run_concurrently
from earshot.sources.scratch import COMPRESSION, materialize, release

# Minimum pool size. A smaller pool would give a task too little variety in its negative samples.
MIN_POOL = 1000

# Each step reads the previous one twice, doubling the query plan, so materialize the state after this many steps.
STEPS_PER_JOB = 4

DEFAULT_SETTING = WarpConfig()


def fit_warp(
    ratings: DataFrame,
    catalog: DataFrame | None = None,
    setting: WarpConfig = DEFAULT_SETTING,
    epochs: int = 1,
) -> FactorModel:
    """Fit a model on distinct pairs. ``catalog`` adds unplayed recordings, which are only used as negatives."""
    entity_counts = (
        _list_entities(ratings, catalog)
        .groupBy(*ENTITY_KEY_COLUMNS)
        .agg(F.sum("n_pairs").alias("n_pairs"))
    )
    state = materialize(
        _with_initial_weights(entity_counts, setting), compression=COMPRESSION
    )
    trainer = WarpTrainer(ratings, state, setting)
    for epoch in range(1, epochs + 1):
        previous_state = state
        state = trainer.run_epoch(state, epoch, is_last=epoch == epochs)
        release(previous_state)
    return to_model(state, ratings, setting)


def initial_state(
    ratings: DataFrame,
    catalog: DataFrame | None = None,
    setting: WarpConfig = DEFAULT_SETTING,
) -> DataFrame:
    """Initialize each user and recording with small random factors that depend only on its key and the seed."""
    return _with_initial_weights(
        _list_entities(ratings, catalog).select(*ENTITY_KEY_COLUMNS).distinct(), setting
    )


def _list_entities(ratings: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """List the user and recording of every pair with ``n_pairs`` = 1, and catalog recordings with 0."""
    entities = _pairs(ratings).select(inline(_pair_entities()), lit(1).alias("n_pairs"))
    return (
        entities
        if catalog is None
        else entities.union(
            catalog.select(lit("recording"), item_column(ratings), lit(0))
        )
    )


def _with_initial_weights(entities: DataFrame, setting: WarpConfig) -> DataFrame:
    factors = random_vector(
        struct(*ENTITY_KEY_COLUMNS),
        setting.n_factors,
        0.5 / setting.n_factors,
        setting.seed,
    )
    weights = concat(factors, array((col("side") == "user").cast("double")))
    squared_grads = array_repeat(lit(1.0), setting.n_factors + 1)
    return entities.select(
        "*",
        _cast_float_array(weights, "weights"),
        _cast_float_array(squared_grads, "squares"),
    )


def to_model(
    state: DataFrame, ratings: DataFrame, setting: WarpConfig = DEFAULT_SETTING
) -> FactorModel:
    """Convert a training state to a model. ``n_pairs`` is computed from ``ratings`` unless the state has it."""
    factor_dfs = []
    for side, key, bias in (
        ("user", "user_id", lit(0.0)),
        (
            "recording",
            item_column(ratings),
            col("weights")[setting.n_factors].cast("double"),
        ),
    ):
        vectors = state.where(col("side") == side).withColumn(
            key, col("key").try_cast(sql_type(ratings, key))
        )
        if "n_pairs" not in state.columns:
            vectors = vectors.join(
                ratings.groupBy(key).agg(count("*").alias("n_pairs")), key, "left"
            )
        vectors_with_counts = vectors.fillna(0, "n_pairs")
        features = F.slice("weights", 1, setting.n_factors).alias("features")
        factor_dfs.append(
            vectors_with_counts.select(key, "n_pairs", features, bias.alias("bias"))
        )
    return FactorModel(*factor_dfs, setting.n_factors)


class WarpTrainer:
    """Trains on one table of distinct pairs. The state must contain all their users and recordings.

    ``also_heard`` lists additional pairs for those users, which are excluded from training and negative sampling.
    """

    def __init__(
        self,
        ratings: DataFrame,
        state: DataFrame,
        setting: WarpConfig = DEFAULT_SETTING,
        also_heard: DataFrame | None = None,
    ) -> None:
        spark = ratings.sparkSession
        self._setting = setting
        self._pairs = _pairs(ratings).withColumn("trains", lit(True))
        if also_heard is not None:
            self._pairs = self._pairs.union(
                _pairs(also_heard).withColumn("trains", lit(False))
            )
        n_pairs, self._n_recordings, self._heavy_users = run_concurrently(
            spark,
            [
                ratings.count,
                state.where(col("side") == "recording").count,
                lambda: find_skewed_keys(self._pairs, "user"),
            ],
        )
        # Worst case: every pair adds a user and a recording, each with its weights and two sums in double precision.
        capacity = block_capacity(spark, 3 * 8 * setting.n_factors, copies=2)
        n_blocks = count_blocks(math.ceil(n_pairs / setting.steps_per_epoch), capacity)
        self._n_pools = max(
            1,
            math.ceil(self._n_recordings / capacity),
            min(n_blocks, self._n_recordings // MIN_POOL),
        )
        self._n_blocks = self._n_pools * math.ceil(n_blocks / self._n_pools)

    def run_epoch(
        self, state: DataFrame, epoch: int, is_last: bool = False
    ) -> DataFrame:
        """Train on every pair once and return the new state as a scratch table. The last epoch drops ``squares``."""
        steps = range(self._setting.steps_per_epoch)
        for first_step in steps[::STEPS_PER_JOB]:
            updated = self._run(
                state, epoch, steps[first_step : first_step + STEPS_PER_JOB]
            )
            is_final_job = is_last and first_step + STEPS_PER_JOB >= len(steps)
            next_state = materialize(
                updated.drop("squares") if is_final_job else updated,
                compression=COMPRESSION,
            )
            if first_step > 0:
                release(state)
            state = next_state
        return state

    def changed_rows(self, state: DataFrame, epoch: int, step: int = 0) -> DataFrame:
        """Run one step and return only the state rows that it updates."""
        return self._run(state, epoch, range(step, step + 1), only_moved=True)

    def _run(
        self,
        state: DataFrame,
        epoch: int,
        step_numbers: range,
        only_moved: bool = False,
    ) -> DataFrame:
        """Run the given steps. Each state row's owner blocks are derived from its key, without reading the pairs."""
        step_args = (
            to_arrow_type(state.schema["key"].dataType),
            self._n_recordings,
            self._n_pools,
            self._n_blocks,
        )
        steps = [
            TrainingStep(self._setting, *step_args, epoch, number, i, only_moved)
            for i, number in enumerate(step_numbers)
        ]
        is_user = col("side") == "user"
        user_block = hash_bucket(self._n_blocks, "key")
        owners = [
            when(is_user, user_block).otherwise(
                hash_bucket(self._n_pools, "key", _salt(step))
            )
            for step in steps
        ]
        metadata_columns = {
            "block": owners[0],
            "route": array(*owners[1:], owners[-1]),
            "is_heavy": is_user & isin_null_safe("key", self._heavy_users),
            "has_moved": lit(False),
            "ticket": lit(0),
        }
        has_pair_counts = "n_pairs" in state.columns
        n_pairs = col("n_pairs") if has_pair_counts else lit(0).alias("n_pairs")
        messages = to_messages(
            state.select(
                *ENTITY_KEY_COLUMNS, "weights", "squares", n_pairs
            ).withColumns(metadata_columns),
            STATE,
        )
        for step in steps:
            messages = self._take(step, messages)
        schema = f"side string, key {sql_type(state, 'key')}, weights array<float>, squares array<float>, n_pairs long"
        updated = group_by_block(messages, self._n_blocks).applyInArrow(
            lambda owned: steps[-1].finish(owned), schema
        )
        return updated if has_pair_counts else updated.drop("n_pairs")

    def _take(self, step: TrainingStep, state_messages: DataFrame) -> DataFrame:
        """Run one step. Replication and training partition the state identically, so Spark reuses one shuffle."""
        batch = hash_bucket(
            step.setting.steps_per_epoch,
            "user",
            "recording",
            lit(f"{step.setting.seed}/{step.epoch}"),
        )
        pairs = self._place_pairs(_salt(step)).withColumn(
            "trains", col("trains") & (batch == step.number)
        )
        owner = hash_bucket(self._n_pools, "recording", _salt(step))
        remote_keys = pairs.where("trains AND NOT in_pool").select(
            owner, "recording", "block"
        )
        requests = group_by_block(
            to_messages(remote_keys.toDF("block", "key", "borrower"), REQUESTS),
            self._n_blocks,
        )
        cogrouped = requests.cogroup(group_by_block(state_messages, self._n_blocks))
        replicas = cogrouped.applyInArrow(
            lambda requested, owned: step.lend(requested, owned), MESSAGE_SCHEMA
        )
        # Keep non-training pairs whose recording is in the pool, so that it is not used as a negative for that user.
        pairs = pairs.where("trains OR in_pool").drop("in_pool")
        return apply_to_blocks(
            pairs,
            state_messages,
            self._n_blocks,
            lambda incoming, owned: step.train(incoming, owned),
            MESSAGE_SCHEMA,
            replicas,
        )

    def _place_pairs(self, salt: Column) -> DataFrame:
        """Assign each pair to its user's ``block``, and set ``in_pool`` if its recording is in that block's pool.

        Pools are assigned to blocks round-robin. A skewed user spans one block per pool, and each of
        their pairs goes to the block whose pool contains the recording.
        """
        pool = hash_bucket(self._n_pools, "recording", salt)
        user_block = hash_bucket(self._n_blocks, "user")
        block = when(
            isin_null_safe("user", self._heavy_users),
            user_block - user_block % self._n_pools + pool,
        ).otherwise(user_block)
        return self._pairs.withColumn("block", block).withColumn(
            "in_pool", col("block") % self._n_pools == pool
        )


def _salt(step: TrainingStep) -> Column:
    return lit(f"{step.setting.seed}/{step.epoch}/{step.number}")


def _pairs(ratings: DataFrame) -> DataFrame:
    """Cast user and recording keys to a common type, so that both can be stored in one table."""
    item_col = item_column(ratings)
    key_type = "string" if item_col == "recording_msid" else "long"
    return ratings.select(
        col("user_id").cast(key_type).alias("user"),
        col(item_col).cast(key_type).alias("recording"),
    )


def _pair_entities() -> Column:
    return array(
        *[
            struct(lit(side).alias("side"), col(side).alias("key"))
            for side in ("user", "recording")
        ]
    )


def _cast_float_array(values: Column, name: str) -> Column:
    return values.cast("array<float>").alias(name)
