"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the source table directory.
All stages except the last preserve the input columns. See the underlying operators for how nulls,
duplicate rows and empty tables are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from hearthwatt.llm.curriculum import mix_in_training_order
from hearthwatt.llm.jaccard_join import drop_near_duplicates
from hearthwatt.llm.packing import assemble_sequences, pack_pieces
from hearthwatt.llm.quality_rules import drop_low_quality
from hearthwatt.llm.queries import (
    PASSAGE_WORDS,
    SEQUENCE_TOKENS,
    SOURCE_SCHEDULES,
    read_corpus_table,
    tokenize_with_defaults,
)
from hearthwatt.llm.rows import parquet_write_order
from hearthwatt.llm.substring_dedup import strip_repeated_passages
from hearthwatt.llm.workspace import Workspace
from hearthwatt.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive, or has a compression ratio atypical of prose."""
    return drop_low_quality(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (Jaccard threshold 0.8 on 5-word shingles), keeping the first."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 20 or more words, keeping the first occurrence, and update ``n_chars``."""
    return strip_repeated_passages(docs, PASSAGE_WORDS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and sort them in training order."""
    return mix_in_training_order(docs, SOURCE_SCHEDULES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its pieces with their token ids, sequence ids and offsets.

    ``position`` is the source row's position in the training mix. Pieces are packed in that order.
    """
    positioned_df = docs.select(
        "doc_id", "text", parquet_write_order(docs).alias("position")
    )
    packed_df = pack_pieces(
        tokenize_with_defaults(positioned_df, carried=["position"]),
        SEQUENCE_TOKENS,
        order="position",
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "position",
        "token_ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, pack) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in preprocessing_stages:
            docs = workspace.settled(stage(spark, docs, sf_dir))
        # Packing materializes its output eagerly, so the intermediate tables are safe to delete.
        return pack(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line, and write the sequences in training order."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed sequences")
    args = parser.parse_args()
    packed_df = run(build_session("corpus pipeline"), args.source)
    assemble_sequences(packed_df, order="position").write.parquet(args.output)


if __name__ == "__main__":
    main()
