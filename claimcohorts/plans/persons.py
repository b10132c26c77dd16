"""Date-of-birth and yearly plan lookups, deduplicated to avoid fan-out when joined to claims."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr


def collapse_dob(dob: DataFrame) -> DataFrame:
    """Aggregate to one row per person with the earliest date, maximum multiple-DOB flag and maximum DOB count."""
    return dob.groupBy("pers_id").agg(
        expr("min(dob_derv) AS dob_derv"),
        expr("max(coalesce(mult_dob, 0)) AS mult_dob"),
        expr("max(greatest(array_size(dobs), 1)) AS n_dobs"),
    )


def known_dob(dob: DataFrame) -> DataFrame:
    """Return ``dob`` and ``mult_dob`` per person. Rows with a null date are ignored, including their flags."""
    return collapse_dob(dob.where("dob_derv IS NOT NULL")).selectExpr(
        "pers_id", "dob_derv AS dob", "mult_dob"
    )


def yearly_plans(enrollment: DataFrame, year_range: tuple[int, int]) -> DataFrame:
    """Count enrollment rows per person, ``year`` and plan within ``year_range``."""
    in_range = enrollment.where(col("yr").between(*year_range)).withColumnRenamed(
        "yr", "year"
    )
    return in_range.groupBy("pers_id", "year", "prim_med_plan").agg(
        expr("count(*) AS n_plan_rows")
    )
