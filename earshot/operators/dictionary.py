"""Dictionary encoding of recordings and users as contiguous integer IDs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from earshot.operators.ordering import add_row_numbers
from earshot.operators.skew import join_skew_aware


def build_catalog(*listen_dfs: DataFrame) -> DataFrame:
    """Return the distinct non-null recordings across the given listening logs."""
    return (
        reduce(DataFrame.union, [df.select("recording_msid") for df in listen_dfs])
        .dropna()
        .distinct()
    )


def build_recording_dictionary(*listen_dfs: DataFrame) -> DataFrame:
    """Assign each recording a zero-based ``recording_intid`` in ascending key order."""
    return add_row_numbers(
        build_catalog(*listen_dfs), ["recording_msid"], "recording_intid"
    )


def build_user_dictionary(listens: DataFrame) -> DataFrame:
    """Assign each non-null user a zero-based ``user_idx`` in ascending key order."""
    return add_row_numbers(
        listens.select("user_id").dropna().distinct(), ["user_id"], "user_idx"
    )


def build_new_dictionary_entries(
    dictionary: DataFrame, listens: DataFrame
) -> DataFrame:
    """Assign IDs in key order to recordings missing from the dictionary, starting after its maximum ID."""
    max_id = dictionary.agg(coalesce(F.max("recording_intid"), lit(-1))).first()[0]
    new_recordings = build_catalog(listens).join(
        dictionary, "recording_msid", "left_anti"
    )
    return add_row_numbers(
        new_recordings, ["recording_msid"], "recording_intid", start=max_id + 1
    )


def encode_recordings(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Append ``recording_intid`` to every row. It is null for a null or unknown key."""
    id_lookup = dictionary.select("recording_msid", "recording_intid")
    return join_skew_aware(df, id_lookup, "recording_msid", "left").select(
        *df.columns, "recording_intid"
    )
