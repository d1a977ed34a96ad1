"""Summary reports that run each operator on a full corpus table with default settings.

Each query takes a SparkSession and a directory of ``NAME.parquet`` tables. If an operator returns text
or token ids, the report contains their digests instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hearthwatt.llm.arrays import chunk_texts
from hearthwatt.llm.chat_format import format_conversations, parse_turns, unescape_text
from hearthwatt.llm.curriculum import plan_curriculum, round_robin_schedules
from hearthwatt.llm.embedding_dedup import CollisionSearchConfig, link_embeddings
from hearthwatt.llm.jaccard_join import cluster_near_duplicates
from hearthwatt.llm.packing import pack_pieces
from hearthwatt.llm.quality_classifier import fit_quality_model, score_quality
from hearthwatt.llm.quality_rules import evaluate_quality
from hearthwatt.llm.substring_dedup import remove_repeated_passages
from hearthwatt.llm.suffix_dedup import remove_repeated_bytes
from hearthwatt.llm.tokens import tokenize_into_pieces, tokenizer_path
from hearthwatt.llm.url_filter import ALLOW, BLOCK, classify_urls
from hearthwatt.llm.words import normalize_whitespace

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 1_024
PASSAGE_WORDS = 20
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
# Average source weights cycle through 1, 2 and 3. Low weights decay during training while high weights increase.
SOURCE_SCHEDULES = round_robin_schedules([1.5, 0.5], [2, 2], [2.5, 3.5])

_CONVERSATION_REPORT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def read_corpus_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the ``source`` directory."""
    return spark.read.parquet(f"{source.rstrip('/')}/{table_name}.parquet")


def tokenize_with_defaults(
    docs: DataFrame, tokenizer_folder: str | None = None, carried: Sequence[str] = ()
) -> DataFrame:
    """Tokenize documents into pieces with default settings and add the token id checksum ``ids_crc32``."""
    tokenizer_file = tokenizer_path(TOKENIZER_FILE, tokenizer_folder)
    pieces_df = tokenize_into_pieces(
        docs, tokenizer_file, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, carried
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "piece", "start", "length", checksum, "token_ids", *carried
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return the position of each piece."""
    pieces_df = tokenize_with_defaults(
        read_corpus_table(spark, source, "documents"), tokenizer_folder
    )
    return pack_pieces(pieces_df.drop("token_ids"), SEQUENCE_TOKENS)


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using ``URL_RULES`` or the models trained from them."""
    classified_df = classify_urls(
        read_corpus_table(spark, source, "pages").select("page_id", "url"), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def shingle_components(spark: SparkSession, source: str) -> DataFrame:
    """Group documents into connected components at a Jaccard threshold of 0.9 on three-word shingles."""
    components_df = cluster_near_duplicates(
        _read_texts(spark, source), shingle_words=3, threshold=0.9
    )
    return components_df.select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words the curriculum samples from each document, and at which training positions."""
    plan_df = plan_curriculum(
        read_corpus_table(spark, source, "documents"), SOURCE_SCHEDULES
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "positions"
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate 20-word passages and report each document's removed word count and remaining text digest."""
    deduped_df = remove_repeated_passages(_read_texts(spark, source), PASSAGE_WORDS)
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalize_whitespace(F.col("text")), 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each document passes the quality rules, with its counts and compression ratio."""
    return evaluate_quality(_read_texts(spark, source)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("reason", "compression_ratio", "n_chunks", "n_bad_chunks"),
    )


def repeated_bytes(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate 100-byte substrings and report each document's removed byte count and remaining bytes digest."""
    deduped_df = remove_repeated_bytes(_read_texts(spark, source), min_bytes=100)
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def embedding_components(spark: SparkSession, source: str) -> DataFrame:
    """Report each vector's link count and component, linking same-label vectors at cosine similarity >= 0.98."""
    linked_df = link_embeddings(
        read_corpus_table(spark, source, "embeddings"),
        ["label"],
        CollisionSearchConfig(min_cosine=0.98),
    )
    return linked_df.select("vec_id", "n_links", "component_id", "kept")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train a quality model and score every document. Labels in the 25% ``held_out`` split are never used."""
    docs = _read_texts(spark, source)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_quality_model(
        docs, read_corpus_table(spark, source, "labels").where(~is_held_out)
    )
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the output, and hash the turns and the text covered by the loss mask.

    Partial SHA-256 digests cannot be merged, so a conversation's parts stream through one task in order.
    """
    parts_df = format_conversations(turns, together=True)
    return parts_df.mapInArrow(
        _digest_conversations, from_arrow_schema(_CONVERSATION_REPORT_SCHEMA)
    )


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (
        part
        for batch in batches
        for chunk in chunk_texts(batch["formatted"])
        for part in batch[chunk].to_pylist()
    )
    reports = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    for report_batch in batched(reports, 10_000):
        yield pa.record_batch(
            list(zip(*report_batch, strict=True)), _CONVERSATION_REPORT_SCHEMA
        )


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted = part["formatted"]
        turns = parse_turns(formatted)
        loss_text = "".join(
            unescape_text(formatted[span["start"] : span["stop"]])
            for span in part["loss_spans"]
        )
        turns_digest.update(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
    return (
        conv_id,
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_corpus_table(spark, source, "documents").select("doc_id", "text")
