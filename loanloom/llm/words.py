"""Tokenize texts into word sequences, grouped into blocks that fit in a single task's memory."""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
)

from loanloom.llm.arrays import byte_lengths, rebatch
from loanloom.llm.packets import (
    PACKET_SCHEMA,
    Inbox,
    Packet,
    packets_to_batch,
    pack,
    unpack,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text per block. A task needs about fifteen times this much memory to process one.
BLOCK_BYTES = 10 * 2**20


class Words(NamedTuple):
    """Dictionary-encoded texts: the word count per text, and each word's index into the sorted 64-bit hashes."""

    lengths: np.ndarray
    codes: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words, lowercasing ASCII letters only. A null text has no words."""
        lengths, codes, vocabulary = split_words(pc.ascii_lower(texts))
        keys, key_indices = np.unique(hash_strings(vocabulary), return_inverse=True)
        return cls(lengths, key_indices[codes], keys)


def count_words(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the word count per text, each word's index into the vocabulary, and the vocabulary."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = byte_lengths(tokens.flatten()) > 0
    lengths = np.bincount(
        pc.list_parent_indices(tokens).to_numpy()[is_word], minlength=len(texts)
    )
    words = tokens.flatten().filter(is_word).dictionary_encode()
    return lengths, words.indices.to_numpy(), words.dictionary


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def recode_by_frequency(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return codes renumbered by descending frequency, which compress better, and the new-to-old mapping."""
    counts = np.bincount(codes)
    used_codes = np.flatnonzero(counts)
    new_to_old = used_codes[np.argsort(-counts[used_codes], kind="stable")]
    old_to_new = np.empty(len(counts), np.int32)
    old_to_new[new_to_old] = np.arange(len(new_to_old))
    return old_to_new[codes], new_to_old


def compute_shard_count(texts: DataFrame, block_bytes: int) -> int:
    """Return a shard count of one per ``block_bytes`` of ``text``. It depends on the data, not the cluster."""
    total_bytes = texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[
        0
    ]
    return math.ceil((total_bytes or 1) / block_bytes)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    return rebatch(batches, lambda batch: byte_lengths(batch["text"]), block_bytes)


def build_word_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize ``id`` and ``text`` rows into numbered blocks. Stage the result to keep the block ids stable."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_blocks(batches, block_bytes):
            words = Words.of(batch["text"])
            codes, new_to_old = recode_by_frequency(words.codes)
            ids = pa.ListArray.from_arrays([0, len(batch)], batch["id"])
            yield pa.record_batch(
                {
                    "ids": ids,
                    "words": [pack(words.lengths, codes, words.keys[new_to_old])],
                }
            )

    blocks = texts.mapInArrow(tokenize_batches, "ids array<long>, words binary")
    return blocks.withColumn("block", monotonically_increasing_id())


def build_request_packets(
    blocks: DataFrame, request_fn: Callable[[int, Words], Iterable[Packet]]
) -> DataFrame:
    """Return the packets produced by calling ``request_fn`` with each block's id and words."""

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, packed_words in zip(
                batch["block"].to_pylist(), batch["words"]
            ):
                yield packets_to_batch(
                    request_fn(block_id, _unpack_words(packed_words))
                )

    return blocks.select("block", "words").mapInArrow(emit_requests, PACKET_SCHEMA)


def apply_responses(
    blocks: DataFrame,
    responses: DataFrame,
    result_fn: Callable[[Words, Inbox | None], dict],
    result_schema: str,
) -> DataFrame:
    """Apply ``result_fn`` to each block and its responses, giving one row per text: ``id`` plus ``result_schema``."""

    def process_block(block: pa.Table, packets: pa.Table) -> pa.Table:
        results = result_fn(
            _unpack_words(block["words"][0]), Inbox(packets) if len(packets) else None
        )
        return pa.table({"id": block["ids"][0].values, **results})

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("to"))
        .applyInArrow(process_block, f"id long, {result_schema}")
    )


def _unpack_words(packed_words: pa.BinaryScalar) -> Words:
    lengths, codes, keys = unpack(packed_words.as_buffer())
    keys, key_indices = np.unique(keys, return_inverse=True)
    return Words(lengths, key_indices[codes], keys)
