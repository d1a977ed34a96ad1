"""Tokenize documents and split the token ids into pieces of bounded length."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from hearthwatt.llm.arrays import (
    to_binary_array,
    flatten_texts,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    chunk_texts,
)

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_BYTES_PER_STEP = 8 * 2**20
# Limit the text per call, since the tokenizer uses hundreds of bytes of memory per token.
_BYTES_PER_CALL = 2**16
_MAX_CACHE_BYTES = 64 * 2**20


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs_df: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_length: int,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_id``, and split the ids into pieces of at most ``max_length``.

    Only longer documents are split, and only the first piece can be short. Returns ``doc_id``, ``piece``
    (zero-based), ``start`` (token offset in the document), ``length`` and ``token_ids`` (little-endian
    uint32). ``passthrough_cols`` are copied to each piece; all other columns are dropped.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and only needs to exist on the driver.
    As in that library, a special token that appears literally in a text is encoded as its id.
    A null or empty text yields only ``eos_id``. Rows with a null or duplicate ``doc_id`` are still tokenized.
    """
    if max_length < 1:
        raise ValueError("A piece must have room for a token.")
    broadcast = docs_df.sparkSession.sparkContext.broadcast(
        {"description": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse a broadcast value across tasks, so storing the encoder in it preserves the word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _Encoder(broadcast.value["description"])
        for batch in batches:
            for chunk in chunk_texts(batch["text"], _BYTES_PER_STEP):
                ids, offsets = broadcast.value["encoder"].encode(batch["text"][chunk])
                docs = batch[chunk].drop_columns("text")
                yield _split_into_pieces(
                    docs,
                    np.insert(ids, offsets[1:], eos_id),
                    np.diff(offsets) + 1,
                    max_length,
                )
        pa.default_memory_pool().release_unused()

    text = F.make_valid_utf8(F.col("text").cast("string")).alias("text")
    schema = StructType(
        [*StructType.fromDDL(_PIECE_SCHEMA), *docs_df.select(*passthrough_cols).schema]
    )
    return docs_df.select(
        F.col("doc_id").cast("long"), *passthrough_cols, text
    ).mapInArrow(tokenize_batches, schema)


def _split_into_pieces(
    docs: pa.RecordBatch, ids: np.ndarray, sizes: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-sizes // max_length)
    row_idx = parent_indices(piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    stop = sizes[row_idx] - (piece_counts[row_idx] - 1 - piece_idx) * max_length
    start = np.maximum(stop - max_length, 0)
    token_ids = to_binary_array(
        ids.astype("<u4").view(np.uint8), 4 * sizes_to_offsets(stop - start)
    ).cast(pa.binary())
    doc_ids, *passthrough_cols = docs.take(row_idx).columns
    return pa.record_batch(
        [
            doc_ids,
            piece_idx.astype(np.int32),
            start,
            stop - start,
            token_ids,
            *passthrough_cols,
        ],
        names=[
            "doc_id",
            "piece",
            "start",
            "length",
            "token_ids",
            *docs.column_names[1:],
        ],
    )


class _Encoder:
    """Encodes batches of texts, caching the ids of each distinct word when the tokenizer allows it.

    A plain byte-level tokenizer never merges a visible character with a following space, or a letter with a
    following non-letter. Splitting there and caching each segment's ids therefore gives the same result.
    """

    def __init__(self, description: str) -> None:
        self._tokenizer = Tokenizer.from_str(description)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(description)
        self._token_bytes = _bytes_per_token(config)
        self._splits = _build_split_table(config)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        if self._token_bytes is None:
            texts = pc.fill_null(texts, "")
            encoded = [
                ids
                for chunk in chunk_texts(texts, _BYTES_PER_CALL)
                for ids in self._ids(texts[chunk].to_pylist())
            ]
            return np.concatenate(encoded), sizes_to_offsets(
                np.array([len(ids) for ids in encoded])
            )

        data, offsets = flatten_texts(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._splits[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        cache_idx = self._learn(segments.dictionary)[segments.indices.to_numpy()]
        counts = np.diff(self._id_offsets)[cache_idx]
        ids = self._known_ids[concat_ranges(self._id_offsets[cache_idx], counts)]
        return ids, sizes_to_offsets(counts)[boundaries.searchsorted(offsets)]

    def _forget(self) -> None:
        self._known_parts = pa.array([], pa.large_binary())
        self._known_ids = np.empty(0, np.uint32)
        self._id_offsets = np.zeros(1, np.int64)

    def _learn(self, segments: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``segments``, encoding and caching any misses."""
        if self._known_parts.nbytes + self._known_ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        hits = pc.index_in(self._known_parts, value_set=segments)
        cache_idx = np.full(len(segments), -1)
        cache_idx[hits.drop_null().to_numpy()] = np.flatnonzero(
            hits.is_valid().to_numpy(zero_copy_only=False)
        )
        misses = segments.filter(cache_idx < 0)
        if len(misses):
            cache_idx[cache_idx < 0] = len(self._known_parts) + np.arange(len(misses))
            batches = (
                [misses[chunk].cast(pa.large_string()).to_pylist()]
                for chunk in chunk_texts(misses, _BYTES_PER_CALL)
            )
            ids = np.concatenate(
                [
                    *chain.from_iterable(
                        self._ids(batch, is_pretokenized=True) for batch in batches
                    )
                ]
            )
            ends = np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), flatten_texts(misses)[1][1:]
            )
            self._id_offsets = np.concatenate(
                [self._id_offsets, len(self._known_ids) + ends]
            )
            self._known_ids = np.concatenate([self._known_ids, ids])
            self._known_parts = pa.concat_arrays([self._known_parts, misses])
        return cache_idx

    def _ids(self, inputs: list, is_pretokenized: bool = False) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized, add_special_tokens=False
        )
        return [np.array(encoding.ids, np.uint32) for encoding in encodings]


def _build_split_table(description: dict) -> np.ndarray:
    """Build a lookup table of the byte pairs that a plain byte-level tokenizer is guaranteed to split."""
    letters = list(string.ascii_letters.encode())
    splits = np.zeros((256, 256), bool)
    splits[0x21:0x7F, list(b" \n")] = True
    splits[letters, :0x7F] = True
    splits[:, letters] = False
    for token in description["added_tokens"]:
        for pair in pairwise(token["content"].encode()):
            splits[pair] = False
    return splits.ravel()


def _bytes_per_token(description: dict) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if this is not a plain byte-level tokenizer."""
    pre_tokenizer = description["pre_tokenizer"] or {}
    model = description["model"]
    added = description["added_tokens"]
    is_plain_byte_level = (
        description["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
    )
    if not is_plain_byte_level:
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added}
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)
