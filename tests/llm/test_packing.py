import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hearthwatt.llm.packing import (
    _SLOT_SCHEMA,
    _assign_slot,
    assemble_sequences,
    pack_pieces,
)
from hearthwatt.llm.packing_plan import count_sequences, plan_sequences
from hearthwatt.llm.tokens import tokenize_into_pieces, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import to_sorted_rows
from tests.support.tables import create_df_from_tuples


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 39), st.integers(1, 50)))
def test_plan_assigns_each_piece_exactly_once(histogram):
    assigned_counts = Counter()
    for contents, num_sequences in plan_sequences(histogram, 40):
        assert (
            num_sequences > 0
            and sum(length * count for length, count in contents) <= 40
        )
        for length, count in contents:
            assigned_counts[length] += count * num_sequences
    assert assigned_counts == histogram


def test_exact_pairs_and_triples_outperform_best_fit_decreasing():
    # Best-fit decreasing alone needs eleven sequences for this histogram.
    assert count_sequences(plan_sequences({51: 6, 27: 6, 26: 6, 23: 12}, 100)) == 9


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    histogram = {
        length: int(1e7 * math.exp(-length / 500)) for length in range(1, 1_024)
    }
    patterns = plan_sequences(histogram, 1_024)
    assert len(patterns) < 4_096
    assert (
        count_sequences(patterns)
        < 1.001 * sum(length * count for length, count in histogram.items()) / 1_024
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.usefixtures("as_if_large")
def test_piece_token_ids_match_tokenizer_output(spark, name):
    rng = random.Random(0)
    fragments = [" ", " ", "  ", "\n", "\t", "\u00a0", "\u2003", "\x1c"]
    fragments += ["'s", "'", "it", "Été", "42", "!?", "😀", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 30_000),
        *("".join(rng.choices(fragments, k=60)) for _ in range(60)),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = []
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        stops = range(len(ids) % 16 or 16, len(ids) + 1, 16)
        for piece_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    stop - start,
                    np.array(ids[start:stop], "<u4").tobytes(),
                )
            )
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    assert (
        to_sorted_rows(tokenize_into_pieces(docs_df, tokenizer_path(name), 2, 16))
        == expected
    )


@pytest.mark.parametrize(
    "order", [None, "doc_id", "length"], ids=["unordered", "null order", "tied order"]
)
@pytest.mark.usefixtures("as_if_large", "many_partitions")
def test_sequences_have_no_gaps_with_skewed_lengths(spark, order):
    lengths = [7] * 300 + random.Random(0).choices(range(1, 65), k=600)
    pieces_df = create_df_from_tuples(
        spark, "doc_id long, length long", [(None, length) for length in lengths]
    ).repartition(4)
    sequence_lengths = defaultdict(int)
    packed_rows = to_sorted_rows(
        pack_pieces(pieces_df, 64, order).select("sequence_id", "offset", "length")
    )
    for sequence_id, offset, length in packed_rows:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(length for *_, length in packed_rows) == sorted(lengths)
    assert max(sequence_lengths.values()) == 64
    assert len(sequence_lengths) <= 1.01 * sum(lengths) / 64


@pytest.mark.usefixtures("many_partitions")
def test_ordered_packing_preserves_locality_without_extra_sequences(spark):
    lengths = random.Random(0).choices(range(1, 17), k=20_000)
    pieces_df = create_df_from_tuples(
        spark, "position long, length long", list(enumerate(lengths))
    ).repartition(4)

    def compute_position_spreads(order):
        grouped = pack_pieces(pieces_df, 16, order).groupBy("sequence_id")
        return [
            spread
            for _, spread in grouped.agg(
                (F.max("position") - F.min("position")) / len(lengths)
            ).collect()
        ]

    ordered_spreads = compute_position_spreads("position")
    unordered_spreads = compute_position_spreads(None)
    assert len(ordered_spreads) == len(unordered_spreads)
    assert np.mean(ordered_spreads) < 0.03 and np.mean(unordered_spreads) > 0.25


def test_slot_assignment_is_exact_for_a_trillion_pieces_of_equal_length(spark):
    half = 5 * 10**11
    slots = [(half, 2 * half, 1, 0, 0), (half, half, 1, half, 0)]
    last_two_df = create_df_from_tuples(
        spark,
        f"number long, slots array<struct<{_SLOT_SCHEMA}>>",
        [(2 * half - n, slots) for n in (1, 2)],
    )
    assigned_df = last_two_df.select(
        _assign_slot(F.col("number"), F.col("slots")).alias("place")
    )
    assert to_sorted_rows(
        assigned_df.select("place.slot.first_sequence", "place.turn")
    ) == [(0, half - 1), (half, half - 1)]


def test_rows_with_invalid_lengths_get_null_offsets(spark):
    pieces_df = create_df_from_tuples(
        spark, "length long, offset string", [(None, "x"), (0, "x"), (3, "x"), (9, "x")]
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 8)
    assert to_sorted_rows(packed_df.select("length", "offset")) == [
        (None, None),
        (0, None),
        (3, 0),
        (9, None),
    ]
    assert_conflicting_columns_preserved(packed_df)


def test_assembled_sequences_unpack_to_original_pieces(spark):
    docs_df = documents(
        spark, [(1, "a b c"), (1, "a b c"), (None, None), (2, generate_text(2, 9))]
    )
    pieces_df = tokenize_into_pieces(docs_df, tokenizer_path("byte_bpe_50k.json"), 2, 8)
    unpacked = Counter()
    for sequence in assemble_sequences(pack_pieces(pieces_df, 8)).collect():
        parts = np.split(
            np.frombuffer(sequence.token_ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
        )
        unpacked.update(
            (doc_id, part.tobytes()) for doc_id, part in zip(sequence.doc_ids, parts)
        )
    assert unpacked == Counter(to_sorted_rows(pieces_df.select("doc_id", "token_ids")))
