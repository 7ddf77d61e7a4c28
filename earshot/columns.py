"""Column groups and defaults shared across the library."""

from pyspark.sql import DataFrame

PAIR_KEY_COLUMNS = ["user_id", "recording_msid"]
LISTEN_KEY_COLUMNS = [*PAIR_KEY_COLUMNS, "ts"]

LIST_LENGTH = 100
NDCG_CUTOFF = 10

# Floating-point sums depend on summation order, so round them to this many decimals before ranking.
RANKING_DECIMALS = 9


def item_column(df: DataFrame) -> str:
    """Return the name of the recording identifier column: the dictionary id if present, otherwise the key.

    A newly built dictionary assigns ids in ascending key order, so tie-breaking is the same on either column.
    """
    return "recording_intid" if "recording_intid" in df.columns else "recording_msid"
