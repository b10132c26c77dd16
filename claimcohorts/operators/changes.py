"""Change detection between two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, struct, when


def compare_versions(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key in either version, with its ``action`` and new values.

    The action is insert, delete, update or keep. Value comparison is null-safe, and deleted rows have null values.
    """
    value_cols = [column for column in new_df.columns if column not in keys]
    before = old_df.select(*keys, struct(*value_cols).alias("_old"))
    after = new_df.select(*keys, struct(*value_cols).alias("_new"))
    action = (
        when(isnull("_old"), "insert")
        .when(isnull("_new"), "delete")
        .when(expr("_old <=> _new"), "keep")
        .otherwise("update")
    )
    return before.join(after, list(keys), "full").select(
        *keys, action.alias("action"), "_new.*"
    )
