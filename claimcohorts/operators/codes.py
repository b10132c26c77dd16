"""Match claim codes against code lists.

The output has one row per matching billed code and list entry, with the claim header, ``dos`` and
``dos_thru``, the code as ``billed``, and the entry's columns. With ``trim``, leading and trailing
spaces are first stripped from both codes; case and other whitespace are always significant.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from claimcohorts.operators.sizes import broadcast_if_small

# Code systems in the code lists: one for diagnoses, two for procedures.
ICD_10_CM = "ICD-10-CM"
CPT = "CPT"
ICD_10_PCS = "ICD-10-PCS"
CODE_TYPES = (ICD_10_CM, CPT, ICD_10_PCS)

# Code lists used by the study.
DELIVERY_LIST = "delivery"
NEWBORN_LIST = "newborn"
MULTIPLE_BIRTH_LIST = "delivery_twin_excl"
STILLBIRTH_LIST = "stillbirth_excl"

_CLAIM_HEADER = ("pers_id", "clm_id", "yr", "payor_code")


def select_entries(
    codelists: DataFrame, list_name: str, code_types: Sequence[str] = CODE_TYPES
) -> DataFrame:
    """Select one code list's entries of the given code types. Names must match exactly, and duplicates are kept."""
    return codelists.where(
        (col("tab") == list_name) & col("code_type").isin(*code_types)
    )


def match_diagnoses(diagnoses: DataFrame, entries: DataFrame, trim: bool) -> DataFrame:
    """Match diagnosis rows against the ICD-10-CM entries."""
    billed = diagnoses.selectExpr(
        *_CLAIM_HEADER, "dos", "date(NULL) AS dos_thru", "dx AS billed"
    )
    return _match(billed, entries.where(f"code_type = '{ICD_10_CM}'"), trim)


def match_procedures(
    claim_lines: DataFrame, entries: DataFrame, trim: bool
) -> DataFrame:
    """Match the procedure codes on claim lines against all non-diagnosis entries."""
    billed = claim_lines.selectExpr(
        *_CLAIM_HEADER, "dos_from AS dos", "dos_thru", "proc_cd AS billed"
    )
    return _match(billed, entries.where(f"code_type != '{ICD_10_CM}'"), trim)


def match_claims(
    diagnoses: DataFrame, claim_lines: DataFrame, entries: DataFrame, trim: bool
) -> DataFrame:
    """Union the diagnosis and procedure matches. Filtering on ``is_diagnosis`` prunes the other table's scan."""
    diagnosis_matches = match_diagnoses(diagnoses, entries, trim).selectExpr(
        "*", "true AS is_diagnosis"
    )
    return diagnosis_matches.union(
        match_procedures(claim_lines, entries, trim).selectExpr("*", "false")
    )


def _match(billed: DataFrame, entries: DataFrame, trim: bool) -> DataFrame:
    if trim:
        entries = entries.withColumn("code", F.trim("code"))
    return billed.join(
        broadcast_if_small(entries),
        expr("trim(billed) = code" if trim else "billed = code"),
    )
