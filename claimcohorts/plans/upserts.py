"""Upsert late-arriving data into stored episodes and infant records.

A merge takes the current source tables and ``new_claims``, the newly loaded claim rows. The new
rows only identify which keys to recompute, so merges are idempotent. The result table is updated
atomically at the end, so an interrupted merge leaves the previous version intact. A merge returns
a lazily evaluated diff of the two versions.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from claimcohorts.config import DEFAULT_CONFIG, StudyConfig
from claimcohorts.operators.changes import compare_versions
from claimcohorts.operators.joins import lookup_join
from claimcohorts.operators.sizes import safe_to_broadcast
from claimcohorts.plans.deliveries import CLAIM, EPISODE, DeliveryJob, find_code_hits
from claimcohorts.plans.infants import (
    SPINE_COLUMNS,
    InfantJob,
    build_birth_spine,
    covered_months,
)
from claimcohorts.sources.incremental import KeyedTable
from claimcohorts.sources.scratch import materialize, passing_scratch, tidy
from claimcohorts.sources.tables import CLAIM_TABLES, Sources

ENROLLMENT_DIGEST = "enrollment_digest"


def filter_loaded_since(sources: Sources, since: date) -> Sources:
    """Return the claim rows loaded on or after ``since``. Rows with a null load date are treated as old."""
    return Sources(
        sources.spark,
        lambda table: sources[table].where(col("load_dt") >= since),
        sources.id_types,
    )


def _distinct_keys(new_claims: Sources, key_columns: list[str]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (new_claims[table].select(*key_columns) for table in CLAIM_TABLES),
    ).distinct()


class EpisodeTable:
    """Episode summaries, stored with their underlying dated hits to avoid reprocessing unchanged claims."""

    def __init__(
        self, spark: SparkSession, folder: str, config: StudyConfig = DEFAULT_CONFIG
    ):
        self.config = config
        self._hits = KeyedTable(spark, f"{folder}/delivery_spanned_hits", CLAIM)
        self._episodes = KeyedTable(
            spark, f"{folder}/delivery_episode_summary", ["pers_id"]
        )

    def read(self) -> DataFrame:
        return self._episodes.read()

    @passing_scratch()
    def build(self, sources: Sources) -> None:
        hits = self._hits.write(DeliveryJob(sources, self.config).spanned_hits)
        self._episodes.write(self._summaries(sources, hits))

    @tidy
    def merge(self, sources: Sources, new_claims: Sources) -> DataFrame:
        """Recompute date spans for claims with new rows, then rebuild all episodes for the affected persons.

        A single late-arriving line can extend a claim, merge two episodes and renumber the rest, so
        episodes must be replaced per person. The code lists and dates of birth must be unchanged.
        """
        previous_episodes = self.read()
        affected_claims = materialize(_distinct_keys(new_claims, CLAIM), "claims")
        updated_hits = self._spanned_hits_of(sources, affected_claims)
        self._hits.replace(updated_hits.select(*CLAIM).distinct(), updated_hits)

        person_ids = updated_hits.select("pers_id").distinct()
        self._episodes.replace(
            person_ids,
            self._summaries(
                sources, materialize(self._hits.rows_of(person_ids), "hits")
            ),
        )
        return compare_versions(previous_episodes, self.read(), EPISODE)

    def _spanned_hits_of(self, sources: Sources, claim_keys: DataFrame) -> DataFrame:
        """Return dated hits for the given distinct claim keys. Codes are matched first, as most claims have no match."""
        hits = find_code_hits(
            sources["med_dx"], sources["medical_adj"], sources["codelists"]
        )
        # The optimizer pushes a semi-join below the code match, which only helps if the join needs no shuffle.
        how = "left_semi" if safe_to_broadcast(claim_keys) else "inner"
        job = DeliveryJob(sources, self.config)
        job.code_hits = materialize(
            lookup_join(hits, claim_keys, CLAIM, how, sources.heavy_ids(*CLAIM_TABLES)),
            "hits",
        )
        return job.spanned_hits

    def _summaries(self, sources: Sources, spanned_hits: DataFrame) -> DataFrame:
        job = DeliveryJob(sources, self.config)
        job.spanned_hits = spanned_hits
        return job.summaries


class InfantTable:
    """Stored infant records that support incremental merges.

    Enrollment rows have no load date, and months are often backdated or corrected. To detect changes,
    each record is stored with a hash of the infant's enrollment, which is recomputed on every merge.
    """

    def __init__(
        self, spark: SparkSession, folder: str, config: StudyConfig = DEFAULT_CONFIG
    ):
        self.config = config
        self._records = KeyedTable(spark, f"{folder}/infant_records", ["pers_id"])

    def read(self) -> DataFrame:
        return self._records.read().drop(ENROLLMENT_DIGEST)

    @passing_scratch()
    def build(self, sources: Sources) -> None:
        self._records.write(
            self._records_of(
                sources, materialize(self._spine_with_digests(sources), "infants")
            )
        )

    @tidy
    def merge(self, sources: Sources, new_claims: Sources) -> DataFrame:
        """Upsert records for infants who are new, have new claim rows, or whose enrollment or date of birth changed.

        Infants no longer in the spine, for example because a second date of birth appeared, are deleted.
        """
        existing = self._records.read()
        current_spine = self._spine_with_digests(sources)
        diff = compare_versions(
            existing.select(*current_spine.columns), current_spine, ["pers_id"]
        )
        flagged = diff.join(
            _distinct_keys(new_claims, ["pers_id"]).withColumn("has_news", lit(True)),
            "pers_id",
            "left",
        )
        affected = materialize(flagged.where("has_news OR action != 'keep'"), "infants")
        self._records.replace(
            affected, self._records_of(sources, affected.where("action != 'delete'"))
        )
        return compare_versions(existing, self.read(), ["pers_id"])

    def _spine_with_digests(self, sources: Sources) -> DataFrame:
        spine = materialize(build_birth_spine(sources["dob"], self.config), "spine")
        months = covered_months(sources.large("agg_yrmon_plan"), spine, self.config)
        digest = xxhash64(
            count("*"), F.sum(xxhash64(*months.columns).cast("decimal(38)"))
        )
        return spine.join(
            months.groupBy("pers_id").agg(digest.alias(ENROLLMENT_DIGEST)),
            "pers_id",
            "left",
        )

    def _records_of(self, sources: Sources, infants: DataFrame) -> DataFrame:
        job = InfantJob(sources, self.config)
        job.spine = infants.select(*SPINE_COLUMNS)
        return job.records.join(infants.select("pers_id", ENROLLMENT_DIGEST), "pers_id")
