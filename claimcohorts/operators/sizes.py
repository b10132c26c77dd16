"""Size checks for deciding whether to broadcast or repartition a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, octet_length, struct

MAX_LIST_BYTES = 8 * 1024**2
MAX_LIST_ROWS = 100_000
MIN_BYTES_PER_CORE = 16 * 1024**2
# A broadcast row takes 100 to 200 bytes of driver memory, regardless of on-disk compression.
MAX_BROADCAST_ROWS = 1_000_000
MAX_UNCOUNTED_BYTES = 1024**2


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores filter selectivity."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes. Nothing that grows with the data is broadcast beyond it."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)


def safe_to_broadcast(df: DataFrame) -> bool:
    """Check `fits_broadcast` plus a row limit, since the size estimate ignores compression and exploded rows."""
    n_bytes = estimated_bytes(df)
    if n_bytes > broadcast_limit(df.sparkSession):
        return False
    return n_bytes <= MAX_UNCOUNTED_BYTES or df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a code list or similar table if it is small; leave a large one to be shuffled.

    The actual size is measured only if the estimate is inconclusive, as with a table read from a database.
    """
    if estimated_bytes(df) > MAX_LIST_BYTES:
        row_sizes = df.limit(MAX_LIST_ROWS + 1).select(
            octet_length(struct("*").cast("string")).alias("width")
        )
        n_rows, n_bytes = row_sizes.selectExpr(
            "count(*)", "coalesce(sum(width), 0)"
        ).first()
        if n_rows > MAX_LIST_ROWS or n_bytes > MAX_LIST_BYTES:
            return df
    return broadcast(df)


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a table whose files are too small to occupy every core. Use before expensive per-row work."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if estimated_bytes(df) < n_cores * MIN_BYTES_PER_CORE
        else df
    )
