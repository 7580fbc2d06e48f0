"""Byte-level BPE tokenization using a lookup table of distinct words.

Spark pre-tokenizes the texts into words, whose boundaries BPE merges never cross. Each distinct word
in the corpus is encoded once, and its token ids are joined back to its occurrences. Texts are processed
in dictionary-encoded blocks, which avoids join skew: even a word that makes up a third of the corpus
enters the join only once per block, and the text itself is shuffled only as compressed dictionary
indices. All words that a block sends to one shard of the lookup table are packed into a single row.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from loanloom.functions.frames import create_local_df
from loanloom.llm.arrays import byte_lengths, lengths_to_offsets, rebatch, slice_by_size
from loanloom.llm.packets import (
    PACKET_SCHEMA,
    Inbox,
    Packet,
    packets_to_batch,
    pack,
    assign_shards,
    iter_shard_slices,
)
from loanloom.llm.rows import column, select_id_and_text
from loanloom.llm.staging import Scratch, stage
from loanloom.llm.words import recode_by_frequency, compute_shard_count, hash_strings

BLOCK_WORDS = 2_000_000
# The word table gets about one shard per (this value * block_words) bytes of input text.
_SHARD_BYTES_PER_WORD = 16

# The pre-tokenization regex that byte-level tokenizers apply before merging.
_PRETOKENIZE_PATTERN = (
    r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Splits only where whitespace begins, which is always a _PRETOKENIZE_PATTERN boundary too.
_WHITESPACE_SPLIT_PATTERN = r"(?U)\s*+\S+|\s+"

# Vocabularies represent these bytes as their Latin-1 characters, and the rest as U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Decoding joins this many token ids per row, since per-row overhead far exceeds the cost of a lookup.
_TOKENS_PER_ROW = 16
_BYTES_AT_ONCE, _WORDS_AT_ONCE = 2**16, 2**17


@dataclass(frozen=True)
class BytePairCodec:
    """BPE encoder and decoder that matches the tokenizers library, without adding or skipping special tokens."""

    tokenizer: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | os.PathLike) -> "BytePairCodec":
        """Load a tokenizer file on the driver and broadcast it, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_file(os.fspath(path))
        if not _supports_wordwise_encoding(json.loads(tokenizer.to_str())):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return cls(spark.sparkContext.broadcast(tokenizer))

    def split(self, text: Column) -> Column:
        """Pre-tokenize a text into words that concatenate back to it. Null gives an empty array.

        A text containing an added token, or a character newer than the JVM's Unicode tables, is split
        on whitespace only. The tokenizer makes the remaining splits when it encodes those words.
        """
        text = coalesce(text, lit(""))
        needs_fallback = text.rlike(r"\p{Cn}")
        for token in self.tokenizer.value.get_added_tokens_decoder().values():
            needs_fallback |= text.contains(token.content)
        whitespace_split, pretokenized = (
            regexp_extract_all(text, lit(pattern), 0)
            for pattern in (_WHITESPACE_SPLIT_PATTERN, _PRETOKENIZE_PATTERN)
        )
        return when(needs_fallback, whitespace_split).otherwise(pretokenized)

    def word_table(self, word_lists: DataFrame) -> DataFrame:
        """Build the lookup table of token ``ids`` for each distinct ``word`` that blocks sent to a ``shard``."""
        tokenizer = self.tokenizer

        def encode_shard(packets: pa.Table) -> pa.Table:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            inbox, token_ids = Inbox(packets), []
            words = _to_string_array(*inbox.joined("words")).unique()
            for chunk in slice_by_size(byte_lengths(words), _BYTES_AT_ONCE):
                encodings = tokenizer.value.encode_batch_fast(
                    words[chunk].to_pylist(), add_special_tokens=False
                )
                token_ids.append(
                    pa.array(
                        [encoding.ids for encoding in encodings], pa.list_(pa.int32())
                    )
                )
            return pa.table(
                {
                    "shard": np.full(len(words), inbox.address),
                    "word": words,
                    "ids": pa.concat_arrays(token_ids),
                }
            )

        return word_lists.groupBy("to").applyInArrow(
            encode_shard, "shard long, word string, ids array<int>"
        )

    def piece_table(self, spark: SparkSession) -> DataFrame:
        """Build the lookup table that maps each ``token`` id to its raw bytes, ``piece``."""
        unprintable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {
            chr(0x100 + index): byte for index, byte in enumerate(unprintable)
        }

        def token_to_bytes(token: str) -> bytes:
            return (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )

        pieces = (
            (token_id, token_to_bytes(token))
            for token, token_id in self.tokenizer.value.get_vocab().items()
        )
        return stage(
            create_local_df(spark, pieces, "token int, piece binary").coalesce(1),
            "bpe-pieces",
        )

    def encode(
        self,
        documents: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        block_words: int = BLOCK_WORDS,
    ) -> DataFrame:
        """Tokenize ``documents``, returning one row per input row, including duplicates and null ids.

        The output has the id column, ``token_ids``, and ``packed_ids``: the same ids as the little-endian
        unsigned 32-bit integers that training jobs read. Null or empty text has no tokens.
        """
        texts_df = select_id_and_text(documents, id_column, text_column)
        num_shards = compute_shard_count(texts_df, _SHARD_BYTES_PER_WORD * block_words)
        words_df = texts_df.select("id", self.split(col("text")).alias("words"))
        with Scratch("bpe-words") as scratch:
            blocks_df = scratch.stage(_build_blocks(words_df, block_words, num_shards))
            word_lists = blocks_df.selectExpr(
                "'words' AS kind", "block AS sender", "inline(word_lists)"
            )
            lookup_df = scratch.stage(self.word_table(word_lists))
            joined_df = (
                word_lists.groupBy("to")
                .cogroup(lookup_df.groupBy("shard"))
                .applyInArrow(_lookup_token_ids, PACKET_SCHEMA)
            )
            token_ids_df = stage(joined_df.drop("amount"), "bpe-ids")
            scratch.discard(lookup_df)
            position_packets = blocks_df.selectExpr(
                "block AS to",
                "'positions' AS kind",
                "block AS sender",
                "positions AS data",
            )
            positions_df = stage(position_packets, "bpe-positions")

        packets_df = positions_df.unionByName(token_ids_df).repartition(
            max(positions_df.count(), 1), "to"
        )
        encoded_df = packets_df.mapInArrow(
            _assemble_blocks, "id long, token_ids array<int>, packed_ids binary"
        )
        return encoded_df.withColumnRenamed("id", id_column)

    def decode(
        self,
        encoded_df: DataFrame,
        ids_column: str = "token_ids",
        text_column: str = "text",
    ) -> DataFrame:
        """Replace ``ids_column`` with the decoded text, overwriting any existing ``text_column``.

        Null ids, unknown ids and null arrays decode to an empty string. Invalid UTF-8 becomes U+FFFD.
        """
        passthrough_columns = encoded_df.drop(ids_column, text_column).columns
        row_struct = (
            struct(*map(column, passthrough_columns))
            if passthrough_columns
            else lit(True)
        )
        slots = range(_TOKENS_PER_ROW)
        chunks_df = (
            encoded_df.select(row_struct.alias("row"), column(ids_column).alias("ids"))
            .selectExpr(
                "*",
                f"explode(sequence(0, greatest(size(ids) - 1, 0), {_TOKENS_PER_ROW})) AS start",
            )
            .selectExpr(
                "if(start = 0, row, NULL) AS row",
                *(f"get(ids, start + {i}) AS token_{i}" for i in slots),
            )
        )
        # The broadcast size is bounded by the vocabulary, and a broadcast join preserves row order.
        vocab_df = self.piece_table(encoded_df.sparkSession)
        for i in slots:
            chunks_df = chunks_df.join(
                broadcast(vocab_df.toDF(f"token_{i}", f"piece_{i}")),
                f"token_{i}",
                "left",
            )
        pieces_df = chunks_df.select(
            "row",
            concat(*(coalesce(f"piece_{i}", lit(b"")) for i in slots)).alias("piece"),
        )
        decoded_df = pieces_df.mapInArrow(
            _decode_batches,
            StructType([pieces_df.schema["row"], StructField("text", StringType())]),
        )
        return decoded_df.select(
            *(col("row")[name].alias(name) for name in passthrough_columns),
            col("text").alias(text_column),
        )


def _supports_wordwise_encoding(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["model"]["type"] == "BPE"
        and not config["model"]["dropout"]
        and config["normalizer"] is None
        and pre_tokenizer.get("type")
        == (config["decoder"] or {}).get("type")
        == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"] or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )


def _build_blocks(words_df: DataFrame, block_words: int, num_shards: int) -> DataFrame:
    """Dictionary-encode texts into blocks: distinct words in one list per shard, and indices in ``positions``."""

    def build_partition_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _build_block(batch, num_shards)
            for batch in rebatch(batches, _word_counts, block_words)
        )

    blocks_df = words_df.mapInArrow(
        build_partition_blocks,
        "word_lists array<struct<to long, data binary>>, positions binary",
    )
    return blocks_df.withColumn("block", monotonically_increasing_id())


def _word_counts(batch: pa.RecordBatch) -> np.ndarray:
    return pc.list_value_length(batch["words"]).to_numpy()


def _build_block(batch: pa.RecordBatch, num_shards: int) -> pa.RecordBatch:
    words = batch["words"].flatten().dictionary_encode()
    positions, frequency_order = recode_by_frequency(words.indices.to_numpy())
    shard_ids = assign_shards(hash_strings(words.dictionary), num_shards)[
        frequency_order
    ]
    shard_order = np.argsort(shard_ids, kind="stable")
    word_lists = []
    for shard, shard_slice in iter_shard_slices(shard_ids[shard_order]):
        shard_words = words.dictionary.take(frequency_order[shard_order[shard_slice]])
        lengths = byte_lengths(shard_words)
        word_lists.append(
            (
                shard,
                pack(
                    lengths,
                    np.frombuffer(shard_words.buffers()[2], np.uint8, lengths.sum()),
                ),
            )
        )

    doc_ids = batch["id"].fill_null(0).to_numpy()
    null_id_mask = batch["id"].is_null().to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {
            "word_lists": pa.array(
                [word_lists],
                pa.list_(pa.struct({"to": pa.int64(), "data": pa.binary()})),
            ),
            "positions": [
                pack(doc_ids, null_id_mask, _word_counts(batch), positions, shard_ids)
            ],
        }
    )


def _to_string_array(lengths: np.ndarray, data: np.ndarray) -> pa.Array:
    return _to_binary_array(lengths_to_offsets(lengths), data).cast(pa.string())


def _lookup_token_ids(word_lists: pa.Table, table: pa.Table) -> pa.Table:
    """Look up the token ids for each block's word list in one shard, preserving word order."""
    inbox = Inbox(word_lists)
    block_ids, word_arrays = zip(
        *(
            (block_id, _to_string_array(*arrays))
            for block_id, arrays in inbox.each("words")
        )
    )
    indices = pc.index_in(pa.concat_arrays(word_arrays), table["word"]).to_numpy()
    all_token_ids = table["ids"].combine_chunks()
    packets = []
    for block_id, block_indices in zip(
        block_ids,
        np.split(indices, lengths_to_offsets(list(map(len, word_arrays)))[1:-1]),
    ):
        token_ids = all_token_ids.take(block_indices)
        payload = pack(
            token_ids.value_lengths().to_numpy(),
            *recode_by_frequency(token_ids.values.to_numpy()),
        )
        packets.append(Packet(block_id, "ids", inbox.address, payload))
    return pa.table(packets_to_batch(packets))


def _assemble_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assemble the blocks in a partition, typically one. All input is read before writing the output,
    which is about ten times larger, because a socket that is full in both directions can stall.
    """
    if input_batches := list(batches):
        packets = pa.Table.from_batches(input_batches)
        for block_id in packets["to"].unique():
            yield from _assemble_block(
                Inbox(packets.filter(pc.equal(packets["to"], block_id)))
            )


def _assemble_block(inbox: Inbox) -> Iterator[pa.RecordBatch]:
    """Build the token ids of each document in a block from its dictionary indices and per-word token ids."""
    doc_ids, null_id_mask, word_counts, positions, shard_ids = inbox.joined("positions")
    shard_results = [
        pa.ListArray.from_arrays(
            lengths_to_offsets(token_counts), dictionary[codes].astype("<i4")
        )
        for _, (token_counts, codes, dictionary) in inbox.each("ids")
    ]
    tokens_by_shard = pa.chunked_array(
        shard_results, pa.list_(pa.int32())
    ).combine_chunks()
    tokens_by_word = tokens_by_shard.take(
        np.argsort(np.argsort(shard_ids, kind="stable"))
    )
    doc_offsets = lengths_to_offsets(word_counts)

    for chunk in slice_by_size(word_counts, _WORDS_AT_ONCE):
        word_tokens = tokens_by_word.take(
            positions[doc_offsets[chunk.start] : doc_offsets[chunk.stop]]
        )
        offsets = word_tokens.offsets.to_numpy()[lengths_to_offsets(word_counts[chunk])]
        token_ids = word_tokens.values.to_numpy()
        yield pa.record_batch(
            {
                "id": pa.array(doc_ids[chunk], mask=null_id_mask[chunk]),
                "token_ids": pa.ListArray.from_arrays(offsets, token_ids),
                "packed_ids": _to_binary_array(4 * offsets, token_ids),
            }
        )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive pieces into texts. Each non-null ``row`` marks the start of a new text."""
    pending_row, buffer = None, bytearray()
    for batch in batches:
        starts = np.flatnonzero(batch["row"].is_valid())
        offsets = len(buffer) + lengths_to_offsets(byte_lengths(batch["piece"]))
        pieces = pa.ListArray.from_arrays([0, len(batch)], batch["piece"])
        buffer += pc.binary_join(pieces, b"")[0].as_py()
        if len(starts):
            rows, boundaries = batch["row"].take(starts), offsets[starts].tolist()
            if pending_row is not None:
                rows, boundaries = pa.concat_arrays([pending_row, rows]), [
                    0,
                    *boundaries,
                ]
            yield _build_text_batch(
                rows[:-1],
                [buffer[start:stop] for start, stop in zip(boundaries, boundaries[1:])],
            )
            pending_row, buffer = rows[-1:], buffer[boundaries[-1] :]
    if pending_row is not None:
        yield _build_text_batch(pending_row, [buffer])


def _build_text_batch(rows: pa.Array, byte_strings: list[bytearray]) -> pa.RecordBatch:
    texts = pa.array(
        [byte_string.decode(errors="replace") for byte_string in byte_strings],
        pa.string(),
    )
    return pa.record_batch({"row": rows, "text": texts})


def _to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
