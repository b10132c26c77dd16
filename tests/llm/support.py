"""Small corpora and helpers for text operator tests. All texts, chat turns and credentials are synthetic."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_rows, create_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ñe öl".split()
FUNCTION_WORDS = "the of and to in".split()

# Synthetic edge cases for splitting, counting and encoding text.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\v\f ",
    "one",
    "It's ÉCOLE İstanbul ΟΔΟΣ straße J\u030c ǅ ﬁn",
    "no\u00a0break\u2003em\u0085next\u2028line\x1cfile\x00nul\ufeffmark",
    "e\u0301 \u0301 😀😀 漢字 ١٢٣ 12345 ½",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> </s>",
    "a" * 3000,
    "ab " * 700,
    "line\n\nline\r\nline\n \n",
)
_FRAGMENTS = st.sampled_from(
    [
        " ",
        " ",
        "\n",
        "'s",
        "aaaa",
        "The",
        "\u0301",
        "<|endoftext|>",
        "!!",
        ".",
        ",",
        '"',
    ]
)
_CHARACTERS = st.text(max_size=8) | st.text(
    st.characters(max_codepoint=255, categories=["L"]), max_size=8
)
TEXT_STRATEGY = st.lists(_FRAGMENTS | _CHARACTERS, max_size=12).map("".join)


def generate_text(rng: Random, n_words: int) -> str:
    def generate_word() -> str:
        synthetic_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice(FUNCTION_WORDS) if rng.random() < 0.25 else synthetic_word

    return " ".join(generate_word() for _ in range(n_words))


def mix_hash(value: int) -> int:
    # The shifts and multipliers of the SplitMix64 finalizer.
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        value = (value ^ value >> shift) * multiplier % 2**64
    return value


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Enumerate `texts` and `EDGE_CASE_TEXTS` from 0, then add a duplicate row, a duplicate id and two null-id rows."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[1], (2, rows[0][1]), (None, rows[0][1]), (None, None)]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add dummy columns with the given names, plus two whose names require quoting."""
    return df.select(
        "*", *(lit("theirs").alias(name) for name in (*column_names, "a.b", "a`b"))
    )


def write_parquet_tables(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def assert_matches_duckdb(actual: DataFrame, folder: str, query: str) -> None:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(query)
        assert actual.columns == expected.columns
        assert_rows(actual, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_udf_or_shuffle(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not [
        operator
        for operator in ("Python", "InArrow", "InPandas", "UDF", "Exchange")
        if operator in plan
    ]
