from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hearthwatt.llm.curriculum import mix_in_training_order, schedules_by_name
from hearthwatt.llm.packing import assemble_sequences
from hearthwatt.llm.queries import TOKENIZER_FILE
from hearthwatt.llm.tokens import tokenizer_path
from hearthwatt.llm.workspace import settled
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support.tables import create_df_from_tuples

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark):
    passage = generate_text("passage", 60)
    original = generate_text("original", 400)
    texts = {
        1: original,
        2: original,
        3: replace_random_words(original, 0, 2),
        4: "spam " * 200,
        5: None,
        6: "",
    }
    texts |= {
        7: f"{generate_text(7, 90)} {passage}",
        8: f"{passage}\n{generate_text(8, 90)}",
        9: generate_text(9, 30_000),
        None: generate_text(0, 50),
    }
    rows = [
        (doc_id, text, None, "web" if doc_id == 9 else None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        create_df_from_tuples(spark, DOCUMENTS_DDL, [*rows, rows[0]])
    )
    outputs, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        assert_conflicting_columns_preserved(docs_df)
        docs_df = settled(stage(spark, docs_df, ""))
        outputs[name] = docs_df.collect()

    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }
    assert id_counts["quality_rules"] == Counter([1, 1, 2, 3, 7, 8, 9, None])
    assert (
        id_counts["jaccard_join"]
        == id_counts["substring_dedup"]
        == Counter([1, 7, 8, 9, None])
    )
    texts[8] = generate_text(8, 90)
    assert all(
        (row.text, row.n_chars) == (texts[row.doc_id], len(row.text))
        for row in outputs["substring_dedup"]
    )
    assert id_counts["source_mixing"] == {1: 3, 7: 3, 8: 3, None: 3, 9: 1}

    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    for doc_id, num_copies in id_counts["source_mixing"].items():
        pieces = sorted(
            (row.start, row.token_ids)
            for row in outputs["packing"]
            if row.doc_id == doc_id
        )
        token_ids = np.frombuffer(
            b"".join(piece for _, piece in pieces[::num_copies]), "<u4"
        )
        assert tokenizer.decode(token_ids[:-1]) == texts[doc_id]


@pytest.mark.parametrize("stored", [True, False])
@pytest.mark.usefixtures("many_partitions")
def test_sequences_follow_the_curriculum(spark, stored):
    # Two of these synthetic texts fill a sequence. Odd-numbered ids belong to the books source.
    rows = [
        (doc_id, " a" * 511, None, "books" if doc_id % 2 else "web", 1_022)
        for doc_id in range(400)
    ]
    mixed_df = mix_in_training_order(
        create_df_from_tuples(spark, DOCUMENTS_DDL, rows),
        schedules_by_name({"web": [1, 0], "books": [0, 1]}),
    )
    packed_df = corpus_pipeline.pack_sequences(
        spark, settled(mixed_df) if stored else mixed_df, ""
    )
    doc_ids = np.concatenate(
        [row.doc_ids for row in assemble_sequences(packed_df, "position").collect()]
    )
    assert (doc_ids % 2).reshape(4, 100).sum(axis=1) == pytest.approx(
        [12.5, 37.5, 62.5, 87.5], abs=5
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path, monkeypatch):
    create_df_from_tuples(spark, DOCUMENTS_DDL, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", str(tmp_path), str(tmp_path / "sequences")]
    )
    corpus_pipeline.main()
    sequences_df = spark.read.parquet(str(tmp_path / "sequences"))
    assert (sequences_df.columns, sequences_df.count()) == (
        ["sequence_id", "doc_ids", "lengths", "token_ids"],
        0,
    )
