"""Claim rows prefiltered to delivery and newborn codes, materialized for jobs that match codes repeatedly."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim

from claimcohorts.operators.codes import DELIVERY_LIST, NEWBORN_LIST
from claimcohorts.operators.sizes import broadcast_if_small
from claimcohorts.plans.job import Job, reused_table
from claimcohorts.sources.schemas import SCHEMAS
from claimcohorts.sources.tables import CLAIM_TABLES, CODED_CLAIMS, Sources


class CodeListClaims(Job):
    """Temporary tables of the diagnoses and claim lines whose trimmed code is on the delivery or newborn list.

    Rows are unmodified and duplicates are preserved, so matching them against either list, with or without
    trimming, gives the same hits as matching the full tables.
    """

    name = "listed_claims"
    reads = CODED_CLAIMS
    stores = {}

    @reused_table
    def med_dx(self) -> DataFrame:
        return self._with_listed_code("med_dx", "dx")

    @reused_table
    def medical_adj(self) -> DataFrame:
        return self._with_listed_code("medical_adj", "proc_cd")

    @cached_property
    def as_sources(self) -> Sources:
        """Lazily built, prefiltered sources. Use only for code matching, since a claim's other lines are missing."""

        def read_table(table_name: str) -> DataFrame:
            return (
                getattr(self, table_name)
                if table_name in CLAIM_TABLES
                else self.sources[table_name]
            )

        return Sources(self.sources.spark, read_table, self.sources.id_types)

    def _with_listed_code(self, table_name: str, code_col: str) -> DataFrame:
        entries = self.sources["codelists"].where(
            col("tab").isin(DELIVERY_LIST, NEWBORN_LIST)
        )
        df = self.sources[table_name]
        projected = df.select(
            *(column for column in df.columns if column in SCHEMAS[table_name])
        )
        return projected.join(
            broadcast_if_small(entries.select("code")),
            trim(code_col) == trim("code"),
            "left_semi",
        )
