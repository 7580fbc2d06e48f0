"""Exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, 2021).

Similar documents are partitioned into groups of bounded size, and each group's matrix row stores the
union of its members' shingles. A document's overlap with that union is an upper bound on its overlap
with any member, so it is compared with the members only if the bound can meet the threshold.

The matrix is kept sparse without introducing false negatives. Shingles unique to one document cannot
contribute to an overlap and get no column, and documents with too many of them are not grouped.
Candidates come from prefix filtering: if a matching union can lack at most m of a document's shared
shingles, probing the m + 1 rarest finds every candidate row. Shingles are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    greatest,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loanloom.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    iter_record_chunks,
    sum_by_group,
)
from loanloom.llm.components import (
    TILE_LINKS_SCHEMA,
    DistinctNodes,
    assign_components,
    links_to_batch,
    collapse_exact_duplicates,
    summarize_tile_links,
)
from loanloom.llm.packets import (
    Inbox,
    Packet,
    scatter_to_shards,
    process_inboxes,
    pack,
    unpack,
)
from loanloom.llm.rows import select_id_and_text, deduplicate_by_id
from loanloom.llm.staging import Scratch, stage
from loanloom.llm.words import (
    BLOCK_BYTES,
    Words,
    build_request_packets,
    compute_shard_count,
    apply_responses,
    build_word_blocks,
)
from loanloom.operators.joins import lookup_join

# Approximate cap on total shingles per group, so long documents form smaller groups.
GROUP_SHINGLES = 2**18

_SHINGLE_CHUNK_SIZE = 4_096

_SHINGLE_SET_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "family": pa.int64(),
        "shingles": pa.binary(),
        "probes": pa.binary(),
    }
)
_GROUP_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "smallest": pa.int64(),
        "largest": pa.int64(),
        "n_members": pa.int64(),
        "probes": pa.list_(pa.int64()),
        "shingles": pa.list_(pa.int64()),
        "members": pa.binary(),
    }
)


def jaccard_join(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    group_size: int = 256,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per id with ``n_shingles``, ``component_id`` (smallest id in the connected component),
    ``n_links`` (number of directly linked documents) and ``kept`` (whether the id equals ``component_id``).
    ``group_size`` and ``block_bytes`` affect performance only, never the result.

    ASCII letters are lowercased. A text shorter than one shingle is treated as a single shingle; null
    texts and texts without words have no shingles and are never linked. Rows with a null id are dropped,
    and duplicate ids are resolved by keeping the greatest text.
    """
    if not (0 < threshold <= 1 and shingle_words > 0 and group_size > 0):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and sizes must be positive."
        )
    texts_df = deduplicate_by_id(
        select_id_and_text(documents, id_column, text_column), "id", "text"
    )
    joiner = _Join(
        shingle_words,
        Fraction(threshold).limit_denominator(10**6),
        compute_shard_count(texts_df, block_bytes),
    )

    with Scratch("jaccard-work") as scratch:
        sets_df = _build_shingle_sets(texts_df, joiner, block_bytes, scratch)
        members_df = collapse_exact_duplicates(
            sets_df.select("id", "n_shingles", "digest"), scratch
        )
        matrix_df = scratch.stage(_build_group_matrix(sets_df, members_df, group_size))
        links_df = scratch.stage(
            _build_candidate_tiles(matrix_df, joiner.threshold).mapInArrow(
                joiner.compare, TILE_LINKS_SCHEMA
            )
        )
        result_df = stage(
            assign_components(members_df, links_df, scratch), "jaccard-join"
        )
    return result_df.select(
        col("id").alias(id_column), "n_shingles", "component_id", "n_links", "kept"
    )


def _build_shingle_sets(
    texts_df: DataFrame, joiner: "_Join", block_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return ``n_shingles`` for every document, plus the ``_SHINGLE_SET_TYPE`` fields for those that could match."""
    blocks_df = scratch.stage(build_word_blocks(texts_df, block_bytes))
    frequencies_df = scratch.stage(
        process_inboxes(
            _count_document_frequencies,
            build_request_packets(blocks_df, joiner.count_shingles),
        )
    )
    output_schema = "n_shingles long, set struct<digest binary, family long, shingles binary, probes binary>"
    signatures_df = apply_responses(
        blocks_df, frequencies_df, joiner.describe_sets, output_schema
    )
    sets_df = scratch.stage(signatures_df.select("id", "n_shingles", "set.*"))
    scratch.discard(blocks_df, frequencies_df)
    return sets_df


def _count_document_frequencies(inbox: Inbox) -> Iterator[Packet]:
    blocks, requests = zip(*inbox.each("shingles"))
    keys, counts = map(np.concatenate, zip(*requests))
    keys, key_indices = np.unique(keys, return_inverse=True)
    frequencies = sum_by_group(key_indices, counts, len(keys))[key_indices]
    for block, (start, stop) in zip(
        blocks,
        pairwise(
            lengths_to_offsets([len(request_keys) for request_keys, _ in requests])
        ),
    ):
        yield Packet(block, "frequencies", inbox.address, pack(frequencies[start:stop]))


def _build_group_matrix(
    sets_df: DataFrame, members_df: DataFrame, group_size: int
) -> DataFrame:
    """Return one row per group, splitting each ``family`` of similar sets into groups of bounded size."""
    nodes_df = members_df.where("id = node").join(
        sets_df.where("family IS NOT NULL").select("id", "family"), "id"
    )
    groups_needed = greatest(
        count("*") / group_size, F.sum("n_shingles") / GROUP_SHINGLES
    )
    part_counts_df = nodes_df.groupBy("family").agg(ceil(groups_needed).alias("parts"))
    salted_df = lookup_join(nodes_df, part_counts_df, "family").selectExpr(
        "id", "copies", "pmod(xxhash64(id), parts) AS part"
    )
    member_struct = struct("id", "copies", "n_shingles", "shingles", "probes")
    groups_df = (
        sets_df.join(salted_df, "id")
        .groupBy("family", "part")
        .agg(collect_list(member_struct).alias("members"))
    )

    def build_group_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_record_chunks(batches):
            yield pa.RecordBatch.from_pylist(
                [_build_group_row(row["members"]) for row in rows], _GROUP_SCHEMA
            )

    return groups_df.select("members").mapInArrow(
        build_group_rows, from_arrow_schema(_GROUP_SCHEMA)
    )


def _build_group_row(members: list[dict]) -> dict:
    ids, copies, sizes = (
        np.array([member[name] for member in members])
        for name in ("id", "copies", "n_shingles")
    )
    member_shingles = [
        np.frombuffer(member["shingles"], np.int64) for member in members
    ]
    union, union_indices = np.unique(
        np.concatenate(member_shingles), return_inverse=True
    )
    bitmap = np.zeros((len(union), (len(members) + 7) // 8), np.uint8)
    for member_index, (start, stop) in enumerate(
        pairwise(lengths_to_offsets([len(shingles) for shingles in member_shingles]))
    ):
        bitmap[union_indices[start:stop], member_index // 8] |= 0x80 >> member_index % 8
    return {
        "group": ids.min(),
        "smallest": sizes.min(),
        "largest": sizes.max(),
        "n_members": len(members),
        "probes": np.unique(
            np.frombuffer(b"".join(member["probes"] for member in members), np.int64)
        ),
        "shingles": union,
        "members": pack(ids, copies, sizes, bitmap.ravel()),
    }


def _build_candidate_tiles(matrix_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``groups`` to compare: each multi-member group alone, and each candidate pair, lower id first."""
    probes_df = matrix_df.selectExpr(
        "group AS asking",
        "smallest AS least",
        "largest AS most",
        "explode(probes) AS shingle",
    )
    postings_df = matrix_df.selectExpr(
        "group AS asked", "smallest", "largest", "explode(shingles) AS shingle"
    )
    numerator, denominator = threshold.as_integer_ratio()
    size_filter = f"{denominator} * largest >= {numerator} * least AND {denominator} * most >= {numerator} * smallest"
    candidate_pairs_df = (
        probes_df.join(postings_df, "shingle")
        .where(f"asking < asked AND {size_filter}")
        .select("asking", "asked")
    )

    payload_expr = "struct(shingles, members)"
    cross_group_df = (
        candidate_pairs_df.distinct()
        .join(
            matrix_df.selectExpr("group AS asking", f"{payload_expr} AS queries"),
            "asking",
        )
        .join(
            matrix_df.selectExpr("group AS asked", f"{payload_expr} AS group"), "asked"
        )
        .repartition("asking", "asked")
    )
    within_group_df = matrix_df.where("n_members > 1").selectExpr(
        f"array({payload_expr}) AS groups"
    )
    return within_group_df.union(cross_group_df.select(array("queries", "group")))


class _Group(NamedTuple):
    """A decoded group. ``bits`` is a bitmap with one row per shingle in the sorted ``union`` and one bit per member."""

    union: np.ndarray
    nodes: DistinctNodes
    sizes: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, payload: pa.StructScalar) -> "_Group":
        union = payload["shingles"].values.to_numpy()
        ids, copies, sizes, bits = unpack(payload["members"].as_buffer())
        return cls(
            union, DistinctNodes(ids, copies), sizes, bits.reshape(len(union), -1)
        )

    def holders(self, shingle_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the shingle-by-member indicator matrix for the given indices into ``union``, in chunks."""
        for start in range(0, len(shingle_indices), _SHINGLE_CHUNK_SIZE):
            bits = self.bits[shingle_indices[start : start + _SHINGLE_CHUNK_SIZE]]
            yield np.unpackbits(bits, axis=1, count=len(self.sizes)).astype(np.float32)


@dataclass(frozen=True)
class _Join:
    shingle_words: int
    threshold: Fraction
    shards: int

    def count_shingles(self, block: int, words: Words) -> Iterator[Packet]:
        keys, key_indices, _ = self._sets(words)
        return scatter_to_shards(
            "shingles", block, self.shards, keys, np.bincount(key_indices)
        )

    def describe_sets(self, words: Words, inbox: Inbox | None) -> dict:
        keys, key_indices, sizes = self._sets(words)
        frequencies = (
            inbox.joined("frequencies")[0][key_indices] if inbox else key_indices
        )
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        max_missing = (
            sum_by_group(lengths_to_segment_ids(sizes), frequencies > 1, len(sizes))
            - min_overlap
        )

        signatures = [None] * len(sizes)
        offsets = lengths_to_offsets(sizes)
        for doc_index in np.flatnonzero((max_missing >= 0) & (sizes > 0)):
            span = slice(offsets[doc_index], offsets[doc_index + 1])
            signatures[doc_index] = _build_set_signature(
                keys[key_indices[span]].view(np.int64),
                frequencies[span],
                max_missing[doc_index],
            )
        return {"n_shingles": sizes, "set": pa.array(signatures, _SHINGLE_SET_TYPE)}

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                tiles = (
                    [_Group.of(payload) for payload in groups]
                    for groups in batch["groups"].slice(start, 256)
                )
                yield links_to_batch(
                    link
                    for groups in tiles
                    for link in self._links(groups[0], groups[-1])
                )

    def _links(
        self, query_group: _Group, target_group: _Group
    ) -> Iterator[tuple[int, int, int]]:
        _, query_indices, target_indices = np.intersect1d(
            query_group.union,
            target_group.union,
            assume_unique=True,
            return_indices=True,
        )
        upper_bounds = sum(
            chunk.sum(axis=0).astype(np.int64)
            for chunk in query_group.holders(query_indices)
        )
        is_candidate = self._suffices(upper_bounds, query_group.sizes)
        if not is_candidate.any():
            return

        chunk_pairs = zip(
            query_group.holders(query_indices), target_group.holders(target_indices)
        )
        overlaps = sum(
            (left[:, is_candidate].T @ right).astype(np.int64)
            for left, right in chunk_pairs
        )
        is_linked = self._suffices(
            overlaps,
            query_group.sizes[is_candidate, None] + target_group.sizes - overlaps,
        )
        candidates = DistinctNodes(
            *(values[is_candidate] for values in query_group.nodes)
        )
        if target_group is query_group:
            is_linked &= candidates.ids[:, None] < target_group.nodes.ids
        yield from summarize_tile_links(candidates, target_group.nodes, is_linked)

    def _suffices(self, overlap: np.ndarray, union_size: np.ndarray) -> np.ndarray:
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def _sets(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a block's sorted distinct shingles, each text's set as indices into them, and the set sizes."""
        shingles, counts = self._shingles(words)
        keys, entries = np.unique(shingles, return_inverse=True)
        entries += np.repeat(np.arange(len(counts)) << 32, counts)
        entries.sort()
        entries = entries[np.diff(entries, prepend=-1) > 0]
        return (
            keys,
            entries & 0xFFFFFFFF,
            np.bincount(entries >> 32, minlength=len(counts)),
        )

    def _shingles(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes and the shingle count per text. Short texts are padded to one shingle."""
        width = self.shingle_words
        lengths = np.maximum(words.lengths, width)
        offsets = lengths_to_offsets(lengths)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.lengths)] = words.keys[words.codes]
        counts = (lengths - width + 1) * (words.lengths > 0)
        window_hashes = combine_hashes(
            padded[shift : len(padded) - width + 1 + shift] for shift in range(width)
        )
        return window_hashes[concat_ranges(offsets[:-1], counts)], counts


def _build_set_signature(
    shingles: np.ndarray, frequencies: np.ndarray, max_missing: int
) -> dict:
    """Build a document's signature, given that a match may lack up to ``max_missing`` of its shared shingles.

    ``family`` is a MinHash over the shingles whose document frequency is close to that of the last probe.
    This excludes both rare edits and boilerplate, so near duplicates tend to share it and other documents do not.
    """
    shared_shingles = shingles[frequencies > 1]
    frequencies = frequencies[frequencies > 1]
    probe_indices = np.argsort(frequencies, kind="stable")[: max_missing + 1]
    last_probe_frequency = frequencies[probe_indices[-1]]
    return {
        "digest": xxhash.xxh3_128_digest(shingles),
        "family": shared_shingles[
            (2 * frequencies >= last_probe_frequency)
            & (frequencies <= 2 * last_probe_frequency)
        ].min(),
        "shingles": shared_shingles.tobytes(),
        "probes": shared_shingles[probe_indices].tobytes(),
    }
