"""Tests for the standard reports on sample and empty tables."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hearthwatt.llm import queries, queries_sql, workspace
from hearthwatt.llm.workspace import Workspace, settled
from tests.support.compare import assert_results_equal, run_sql


@pytest.fixture(scope="module")
def empty(sample, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "embeddings", "pages", "labels", "conversations"):
        pq.write_table(
            pq.read_schema(f"{sample}/{name}.parquet").empty_table(),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def formatted_conversations(spark, source):
    return queries.compute_conversation_digests(
        queries.read_corpus_table(spark, source, "conversations")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.url_verdicts,
        queries.shingle_components,
        queries.source_mix,
        queries.repeated_passages,
        queries.quality_verdicts,
        queries.repeated_bytes,
        queries.embedding_components,
        queries.quality_scores,
        formatted_conversations,
    ],
)
def test_empty_tables_produce_empty_reports(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_repeated_passages_match_reference_sql(spark, sample):
    assert_results_equal(
        queries.repeated_passages(spark, sample),
        run_sql(sample, queries_sql.REPEATED_PASSAGES_SQL),
    )


def test_shingle_components_match_reference_sql(spark, sample):
    assert_results_equal(
        queries.shingle_components(spark, sample),
        run_sql(sample, queries_sql.SHINGLE_COMPONENTS_SQL),
    )


@pytest.mark.parametrize("query", [queries.source_mix, queries.url_verdicts])
def test_mixing_and_url_filtering_avoid_python_udfs_and_cross_joins(
    spark, sample, monkeypatch, capsys, query
):
    original_write = workspace._write_and_reread
    monkeypatch.setattr(
        workspace,
        "_write_and_reread",
        lambda df, path: df.explain() or original_write(df, path),
    )
    query(spark, sample).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 2 and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plans
    )


def test_typical_conversations_are_shuffled_once(spark, sample, capsys):
    formatted_conversations(spark, sample).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_quality_model_has_high_recall_on_held_out_labels(spark, sample):
    scores_df = queries.quality_scores(spark, sample).join(
        queries.read_corpus_table(spark, sample, "labels"), "doc_id"
    )
    recall_df = (
        scores_df.where("held_out")
        .groupBy("quality")
        .agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    )
    recall = dict(recall_df.collect())
    assert recall[1] > 0.95 and recall[0] > 0.85


def test_compression_bands_keep_all_high_quality_documents_that_pass_base_rules(
    spark, sample
):
    evaluated_df = queries.quality_verdicts(spark, sample).join(
        queries.read_corpus_table(spark, sample, "labels"), "doc_id"
    )
    assert {
        row.kept
        for row in evaluated_df.where("quality = 1 AND NOT base_failed").collect()
    } == {True}


def test_workspace_cleans_up_only_its_own_tables(spark):
    with Workspace(spark) as temp_workspace:
        temp_df = temp_workspace.settled(spark.range(3))
        retained_df = settled(temp_df)
        temp_dir = Path(temp_df.inputFiles()[0].removeprefix("file://")).parent
    assert not temp_dir.exists() and temp_dir.parent.exists()
    assert retained_df.count() == 3
