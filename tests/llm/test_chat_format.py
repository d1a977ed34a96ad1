import hashlib
import random

import pytest

from hearthwatt.llm.chat_format import (
    TURN_END,
    TURN_START,
    format_conversations,
    parse_turns,
    unescape_text,
)
from hearthwatt.llm.queries import compute_conversation_digests
from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import to_sorted_rows
from tests.support.tables import create_df_from_tuples


def create_turns_df(spark, rows):
    """Create a DataFrame of chat turns. All test turns are synthetic, including those that imitate turn markers."""
    return create_df_from_tuples(
        spark, "conv_id long, turn long, role string, text string", rows
    ).repartition(3)


def extract_loss_span_texts(row):
    return [
        unescape_text(row.formatted[span.start : span.stop]) for span in row.loss_spans
    ]


def test_applies_chat_template_and_loss_mask(spark):
    # Synthetic turns.
    turns_df = create_turns_df(
        spark, [(1, 1, "assistant", "né <|x|>"), (1, 0, "user", "😀?")]
    )
    (row,) = format_conversations(with_conflicting_columns(turns_df)).collect()
    assert (
        row.formatted
        == "<|im_start|>user\n😀?<|im_end|>\n<|im_start|>assistant\nné <\\|x|><|im_end|>\n"
    )
    assert (row.n_turns, [tuple(span) for span in row.loss_spans]) == (2, [(52, 61)])


@pytest.mark.usefixtures("as_if_large", "many_partitions")
def test_round_trips_arbitrary_text_and_splits_long_conversations(spark):
    rng = random.Random(0)
    fragments = [
        TURN_START,
        TURN_END,
        "<",
        "|",
        "\\",
        "n",
        "\n",
        "<\\",
        "assistant",
        "é",
        "😀",
        "\x00",
    ]

    def generate_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    turn_counts = {0: 300, **{conv_id: 1 + conv_id % 6 for conv_id in range(1, 60)}}
    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", generate_random_text()]),
                generate_random_text(),
            )
            for _ in range(count)
        ]
        for conv_id, count in turn_counts.items()
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns, -2)
    ]
    parts = sorted(
        format_conversations(
            create_turns_df(spark, rows), section_turns=50, part_bytes=900
        ).collect()
    )
    for conv_id, turns in conversations.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        full_text = "".join(part.formatted for part in conv_parts)
        assert parse_turns(full_text) == turns
        assert full_text.count(TURN_START) == full_text.count("<|") // 2 == len(turns)
        loss_texts = [
            text for part in conv_parts for text in extract_loss_span_texts(part)
        ]
        assert loss_texts == [text for role, text in turns if role == "assistant"]
        assert (len(conv_parts) > 1) == (conv_id == 0)
    assert max(len(part.formatted.encode()) for part in parts) < 1_100


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        *[(None, 0, "user", "a")] * 2,
        (None, 1, None, None),
    ]
    parts = (
        format_conversations(create_turns_df(spark, rows))
        .orderBy("section", "part")
        .collect()
    )
    turns = parse_turns("".join(part.formatted for part in parts))
    assert turns == [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]


def test_digests_cover_all_parts_of_very_long_texts(spark):
    long_text = "é<|" * 2_000_000
    rows = [(1, 0, "assistant", long_text), (1, 1, "user", None)]
    rows += [(1, 9_999, "assistant", "<"), (1, 10_000, "assistant", "\\")]
    transcript = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in rows)
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, long_text + "<\\")
    ]
    report_df = compute_conversation_digests(create_turns_df(spark, rows)).drop(
        "formatted_chars"
    )
    assert to_sorted_rows(report_df) == [
        (1, 4, digests[0], len(long_text) + 2, digests[1])
    ]
