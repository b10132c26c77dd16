"""Streaming tables for the delivery job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from claimcohorts.operators.codes import ICD_10_CM
from claimcohorts.operators.joins import selective_join
from claimcohorts.plans.deliveries import (
    CLAIM,
    CLAIM_SPAN,
    HIT_COLUMNS,
    SPAN_COLUMNS,
    attach_spans,
    diagnosis_matches,
    find_service_days,
    label_episodes,
    procedure_matches,
    summarize_episodes,
)
from claimcohorts.sources.incremental import BatchLog
from claimcohorts.sources.scratch import materialize
from claimcohorts.streaming.live import LivePersonTable, LiveTable, distinct_persons


class LiveDeliveryHits(LiveTable):
    """Append-only table of delivery code hits. Diagnoses are deduplicated using Spark's state store.

    Streaming deduplication has no map-side step, so all duplicates of a diagnosis would be shuffled to one task.
    To avoid this skew, they are first deduplicated per input partition, at the cost of doubling the state size.
    """

    name = "delivery_code_hits"

    def writer(self) -> DataStreamWriter:
        return (
            self._hits()
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/rows")
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._hits().schema).parquet(
            f"{self.folder}/rows"
        )

    def _hits(self) -> DataFrame:
        codelists = self.fixed["codelists"]
        salted = diagnosis_matches(self.streams["med_dx"], codelists).withColumn(
            "salt", spark_partition_id()
        )
        diagnoses = salted.dropDuplicates().drop("salt").dropDuplicates()
        return diagnoses.union(
            procedure_matches(self.streams["medical_adj"], codelists)
        )


class LiveDeliveryEpisodes(LivePersonTable):
    """Incrementally updated delivery episode summaries.

    A delivery diagnosis can arrive late for any claim, so each micro-batch logs the date span of every claim
    it contains. Hits go to a separate, much smaller log that identifies the persons affected by a batch.
    The span log is read only for those persons, and earlier claim lines are never rescanned.
    """

    name = "delivery_episode_summary"

    @property
    def hits(self) -> BatchLog:
        return self.log("hits", _deduplicate_diagnoses)

    @property
    def spans(self) -> BatchLog:
        return self.log("spans", _merge_claim_spans)

    def arrivals(self) -> DataFrame:
        claim_lines = self.streams["medical_adj"]
        codelists = self.fixed["codelists"]
        hits = diagnosis_matches(self.streams["med_dx"], codelists).union(
            procedure_matches(claim_lines, codelists)
        )
        return hits.unionByName(
            claim_lines.select(*CLAIM, *SPAN_COLUMNS), allowMissingColumns=True
        ).dropna(subset=CLAIM)

    def remember(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        matches = materialize(
            batch_df.where("code_type IS NOT NULL").select(*HIT_COLUMNS), "matches"
        )
        hits = self.hits.append(matches, batch_id)
        spans = self.spans.append(
            batch_df.where("code_type IS NULL").select(*CLAIM, *SPAN_COLUMNS), batch_id
        )
        # New hits identify affected persons directly. Only new spans (one row per claim) need a lookup in the hit log.
        affected_hits = hits.union(self.hits.rows_of(spans.select(*CLAIM)))
        return materialize(distinct_persons(affected_hits), "persons")

    def rebuild(self, persons: DataFrame) -> DataFrame:
        hits = materialize(_deduplicate_diagnoses(self.hits.rows_of(persons)), "hits")
        # Each log segment has at most one row per claim, so there are no skewed join keys.
        spans = _merge_claim_spans(
            self.spans.rows_of(hits.select(*CLAIM).distinct(), heavy=lambda: {})
        )
        hits_with_spans = materialize(attach_spans(hits, spans), "hits")
        dob = selective_join(
            self.fixed["dob"],
            persons,
            ["pers_id"],
            "left_semi",
            self.fixed.heavy_ids("dob"),
        )
        service_days = materialize(
            find_service_days(hits_with_spans, dob, self.config), "days"
        )
        return summarize_episodes(
            label_episodes(hits_with_spans, service_days, self.config)
        )


def _deduplicate_diagnoses(hits: DataFrame) -> DataFrame:
    is_diagnosis = col("code_type") == ICD_10_CM
    return hits.where(is_diagnosis).distinct().union(hits.where(~is_diagnosis))


def _merge_claim_spans(parts_of_claims: DataFrame) -> DataFrame:
    return parts_of_claims.groupBy(*CLAIM).agg(*map(expr, CLAIM_SPAN))
