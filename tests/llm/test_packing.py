import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimcohorts.llm import queries
from claimcohorts.llm.packing import (
    ID_TYPE,
    TextEncoder,
    assemble_sequences,
    pack_pieces,
    plan_packing,
    tokenize_into_pieces,
)
from claimcohorts.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    TEXT_STRATEGY,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_rows, get_data_folder, create_df

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint"


def reference_pieces(tokenizer_path, rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], ID_TYPE
        )
        for start in range(0, len(token_ids), capacity):
            yield doc_id, start, len(
                piece := token_ids[start : start + capacity]
            ), piece.tobytes(), len(token_ids)


def get_validated_sequence_lengths(placements, capacity):
    """Return each sequence's token count, asserting that its pieces are contiguous and fit within capacity."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    assert (
        list(lengths) == list(range(len(lengths)))
        and max(lengths.values(), default=0) <= capacity
    )
    return list(lengths.values())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_plan_matches_worst_fit_decreasing(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        if bin_loads and min(bin_loads) + length <= 24:
            bin_loads[bin_loads.index(min(bin_loads))] += length
        else:
            bin_loads.append(length)
    placements, ranks = [], []
    for step in plan_packing(Counter(lengths), 24):
        for piece_idx in range(step.n_sequences * step.per_sequence):
            sequence_idx, slot = divmod(piece_idx, step.per_sequence)
            placements.append(
                (
                    step.first_sequence + sequence_idx,
                    step.first_offset + slot * step.length,
                    step.length,
                )
            )
            ranks.append((step.length, step.first_rank + piece_idx))
    assert sorted(get_validated_sequence_lengths(placements, 24)) == sorted(bin_loads)
    assert sorted(ranks) == sorted(
        (length, rank + 1)
        for length, n in Counter(lengths).items()
        for rank in range(n)
    )


@pytest.fixture(scope="module")
def encoder_and_library():
    tokenizer_json = Path(resolve_tokenizer_path(queries.TOKENIZER)).read_text(
        encoding="utf-8"
    )
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=500)
@given(text=TEXT_STRATEGY)
def test_token_ids_match_reference_tokenizer(encoder_and_library, text):
    encoder, reference_tokenizer = encoder_and_library
    (token_ids,) = encoder.encode_all([text.encode()])
    assert (
        np.frombuffer(token_ids, ID_TYPE).tolist()
        == reference_tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_plan_size_is_bounded_for_large_piece_counts():
    assert len(list(plan_packing({100: 10**12, 3000: 10**11, 7: 10**13}, 4096))) < 1000


def test_small_pieces_fill_gaps_with_one_placement_per_gap_size(spark):
    histogram = {**dict.fromkeys(range(129, 257), 2), 1: 9001}
    assert len(list(plan_packing(histogram, 256))) <= 2 * len(histogram)
    rows = [
        (doc_id, 0, length)
        for doc_id, length in enumerate(Counter(histogram).elements())
    ]
    packed_rows = pack_pieces(
        with_conflicting_columns(
            create_df(spark, PIECES_SCHEMA, rows), "band", "width", "nth"
        ),
        capacity=256,
    ).collect()
    assert_rows((row[:3] for row in packed_rows), rows)
    assert (
        len(
            get_validated_sequence_lengths(
                [(row.sequence_id, row.offset, row.length) for row in packed_rows], 256
            )
        )
        == 256
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_preserve_all_token_ids(spark_at_scale, name):
    rng = Random(6)
    tokenizer_path = resolve_tokenizer_path(name)
    short_texts = [generate_text(rng, rng.randint(1, 120)) for _ in range(60)]
    rows = with_edge_case_rows([*short_texts, generate_text(rng, 9000), *["tie"] * 90])
    docs_df = with_conflicting_columns(
        create_documents_df(spark_at_scale, rows), "ids", "length", "start"
    )
    pieces_df = with_conflicting_columns(
        tokenize_into_pieces(docs_df, tokenizer_path, 2, capacity=256),
        "offset",
        "position",
        "first_rank",
    )
    packed_df = pack_pieces(pieces_df, capacity=256)
    assert_rows(
        packed_df.select("doc_id", "start", "length", "ids", "doc_tokens"),
        reference_pieces(tokenizer_path, rows, 256),
    )
    lengths = get_validated_sequence_lengths(
        packed_df.select("sequence_id", "offset", "length").collect(), 256
    )
    assert sum(lengths) > 0.98 * 256 * len(lengths)

    unpacked_pieces = [
        (
            piece.doc_id,
            piece.start,
            piece.length,
            row.ids[4 * piece.offset :][: 4 * piece.length],
        )
        for row in assemble_sequences(packed_df, capacity=256).collect()
        for piece in row.pieces
    ]
    assert_rows(
        unpacked_pieces,
        (piece[:4] for piece in reference_pieces(tokenizer_path, rows, 256)),
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    pieces_df = create_df(spark, PIECES_SCHEMA, [(1, 0, 7), (2, 0, 4)])
    pieces_df = pieces_df.selectExpr(
        "*", "unhex(repeat('05000000', int(length))) AS ids"
    )
    sequences = assemble_sequences(
        pack_pieces(pieces_df, capacity=8), capacity=8, pad_id=255
    ).collect()
    assert sorted(np.frombuffer(row.ids, ID_TYPE).tolist() for row in sequences) == [
        [5] * 4,
        [5] * 7 + [255],
    ]


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(
            create_df(spark, PIECES_SCHEMA, [(1, 0, 3), (2, 0, length)]), capacity=8
        )


@pytest.mark.parametrize(("rows", "lengths"), [([], []), ([(1, None)], [1])])
def test_empty_input_and_null_text(spark, rows, lengths):
    packed_df = pack_pieces(
        tokenize_into_pieces(
            create_documents_df(spark, rows),
            resolve_tokenizer_path(queries.TOKENIZER),
            2,
        )
    )
    assert [row.length for row in packed_df.collect()] == lengths


def test_query_matches_reference_on_sample_data(spark):
    folder = get_data_folder("sf0.001")
    rows = (
        queries.read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    packed_rows = queries.packed_pieces(spark, folder).collect()
    expected = reference_pieces(resolve_tokenizer_path(queries.TOKENIZER), rows, 4096)
    assert_rows(
        (row[:5] for row in packed_rows),
        ((*piece[:3], zlib.crc32(piece[3]), piece[4]) for piece in expected),
    )
    lengths = get_validated_sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], 4096
    )
    assert sum(lengths) > 0.97 * 4096 * len(lengths)
