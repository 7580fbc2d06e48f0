"""Document quality scoring with weighted k-nearest neighbours in a latent semantic analysis (LSA) space.

Each document is a bag of hashed terms: its words, word shapes (``Aa,`` for "Hello,"), n-gram repetition
and length. The latent space is spanned by the top singular vectors of the labelled documents' weighted
term matrix. The labelled vectors are broadcast, and each scored document is compared with all of them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    lit,
    make_valid_utf8,
    xxhash64,
)

from loanloom.llm.arrays import (
    byte_lengths,
    combine_hashes,
    lengths_to_segment_ids,
    slice_by_size,
)
from loanloom.llm.rows import bounded_sample, column, select_id_and_text
from loanloom.llm.vectors import l2_normalize_rows
from loanloom.llm.words import hash_strings, split_words, iter_text_blocks

_WORD_TERMS = 509
_SHAPE_TERMS = 251
_SIZE_TERMS = 12
_WORD_SHAPE_PATTERNS = {
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+": "a",
    r"[\p{Lu}\p{Lt}]+": "A",
    r"\p{N}+": "0",
}
_REPEATED_NGRAM_SIZES = (1, 3)

# Smaller differences in cosine similarity are rounding error and count as ties.
_TIE_TOLERANCE = 1e-12
# Per-row overhead: even an empty text's term vector uses as much memory as tokenizing this many bytes.
_BYTES_PER_ROW = 1_536
_BYTES_AT_ONCE = 6 * 2**20
_PRODUCTS_AT_ONCE = 2**20


@dataclass(frozen=True)
class QualityClassifier:
    """A k-NN classifier. ``voters`` broadcasts the LSA projection, the training unit vectors and their labels."""

    voters: Broadcast
    neighbours: int
    sharpness: float

    def score(self, text: Column) -> Column:
        """Return the similarity-weighted mean label of the full text's nearest neighbours, from 0 to 1.

        Each neighbour is weighted by its cosine similarity raised to ``sharpness``, so a few close examples
        of a rare kind outweigh many distant ones. All ties for the k-th neighbour are included. A null text
        or one without words scores 0. If no training example has a positive similarity, or the training
        set is empty, the score is 0.5.
        """
        broadcast_model = self.voters
        knn_params = (self.neighbours, self.sharpness)

        def score_batch(texts: pa.Array) -> pa.Array:
            sizes = byte_lengths(texts) + _BYTES_PER_ROW
            chunks = (
                compute_term_vectors(texts[span])
                for span in slice_by_size(sizes, _BYTES_AT_ONCE)
            )
            return pa.array(
                np.concatenate(
                    [
                        _compute_quality_scores(
                            terms, *knn_params, *broadcast_model.value
                        )
                        for terms in chunks
                    ]
                )
            )

        return arrow_udf(score_batch, "double")(make_valid_utf8(text.cast("string")))


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_labelled: int = 10_000,
    dimensions: int = 48,
    neighbours: int = 9,
    sharpness: float = 8.0,
    seed: int = 42,
) -> QualityClassifier:
    """Fit the classifier on at most ``max_labelled`` labelled documents, sampled by a hash of the id.

    Labels are 1 for good and 0 for bad. Other values are ignored, as are labels for documents that are
    missing or have no words. For duplicate ids, labels are averaged and the lexicographically greatest
    text is used.
    """
    typed_labels = labels.select(
        column(id_column).cast("long"), column(label_column).cast("double")
    ).toDF("id", "label")
    mean_labels = (
        typed_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    texts = select_id_and_text(documents, id_column, text_column)
    matched_labels = mean_labels.join(texts.select("id"), "id", "left_semi")
    sampled_labels = bounded_sample(
        matched_labels, xxhash64(lit(seed), "id"), max_labelled, matched_labels.count()
    )
    max_text = make_valid_utf8(F.max("text")).alias("text")
    sample = (
        texts.join(broadcast(sampled_labels), "id").groupBy("id", "label").agg(max_text)
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_blocks(batches, _BYTES_AT_ONCE):
            terms = compute_term_vectors(batch["text"])
            features = batch.drop_columns("text").append_column(
                "terms", pa.array(list(terms))
            )
            yield features.filter(terms.any(axis=1))

    terms, train_labels = _collect_in_id_order(
        sample.mapInArrow(
            extract_features, "id long, label double, terms array<float>"
        ).toArrow()
    )
    projection = _fit_lsa_projection(terms, dimensions)
    model = (
        projection,
        np.vstack(
            [
                l2_normalize_rows(chunk @ projection)
                for chunk in _iter_float64_chunks(terms)
            ]
        ),
        train_labels,
    )
    return QualityClassifier(
        documents.sparkSession.sparkContext.broadcast(model), neighbours, sharpness
    )


def _collect_in_id_order(features: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the term matrix and labels sorted by id. Batches are written in place, so terms are copied only once."""
    order = np.argsort(features["id"].to_numpy())
    terms = np.empty(
        (len(order), compute_term_vectors(pa.array([], pa.string())).shape[1]),
        np.float32,
    )
    batches = features["terms"].chunks
    for rows, batch in zip(
        np.split(
            np.argsort(order), np.cumsum([len(chunk) for chunk in batches], dtype=int)
        ),
        batches,
    ):
        terms[rows] = batch.flatten().to_numpy().reshape(-1, terms.shape[1])
    return terms, features["label"].to_numpy()[order]


def _iter_float64_chunks(terms: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the rows as float64 in chunks of a few megabytes."""
    return (
        chunk.astype(float)
        for chunk in np.array_split(terms, 1 + terms.size // _PRODUCTS_AT_ONCE)
    )


def compute_term_vectors(texts: pa.Array) -> np.ndarray:
    """Return one row per text of square-rooted relative term frequencies, so feature groups are weighted alike."""
    lengths, codes, vocabulary = split_words(texts)
    text_indices = lengths_to_segment_ids(lengths)
    word_hashes = hash_strings(pc.utf8_lower(vocabulary))
    for pattern, replacement in _WORD_SHAPE_PATTERNS.items():
        vocabulary = pc.replace_substring_regex(vocabulary, pattern, replacement)
    shapes = vocabulary.dictionary_encode()

    def count_hashed_terms(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
        flat_indices = (
            text_indices * num_buckets
            + (hashes % np.uint64(num_buckets)).astype(np.int64)[codes]
        )
        return np.bincount(flat_indices, minlength=len(texts) * num_buckets).reshape(
            len(texts), num_buckets
        )

    repeat_counts = np.column_stack(
        [
            _count_repeated_ngrams(word_hashes[codes], text_indices, len(texts), n)
            for n in _REPEATED_NGRAM_SIZES
        ]
    )
    length_buckets = np.minimum(np.log2(lengths + 1) // 2, _SIZE_TERMS - 1)
    counts = [
        count_hashed_terms(word_hashes, _WORD_TERMS),
        count_hashed_terms(
            hash_strings(shapes.dictionary)[shapes.indices.to_numpy()], _SHAPE_TERMS
        ),
        repeat_counts,
        lengths[:, None] - repeat_counts,
        (length_buckets[:, None] == np.arange(_SIZE_TERMS))
        * lengths[:, None]
        / _SIZE_TERMS,
    ]
    return np.sqrt(np.hstack(counts) / np.maximum(lengths, 1)[:, None]).astype(
        np.float32
    )


def _count_repeated_ngrams(
    word_hashes: np.ndarray, text_indices: np.ndarray, num_texts: int, n: int
) -> np.ndarray:
    """Count the n-grams in each text that already occurred earlier in that text."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    ngram_hashes = combine_hashes(
        word_hashes[shift : shift + num_ngrams] for shift in range(n)
    )
    keys = text_indices[:num_ngrams].astype(np.uint64) << np.uint64(
        44
    ) | ngram_hashes >> np.uint64(20)
    keys = np.sort(keys[text_indices[:num_ngrams] == text_indices[n - 1 :]])
    return np.bincount(
        (keys[1:][keys[1:] == keys[:-1]] >> np.uint64(44)).astype(np.int64),
        minlength=num_texts,
    )


def _fit_lsa_projection(terms: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a matrix that applies IDF weights and projects onto the top right singular vectors."""
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    gram_matrix = sum(chunk.T @ chunk for chunk in _iter_float64_chunks(terms))
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix * np.outer(idf, idf))
    basis = eigenvectors[:, eigenvalues > 1e-9 * max(eigenvalues[-1], 1)]
    return idf[:, None] * basis[:, -dimensions:]


def _compute_quality_scores(
    terms: np.ndarray,
    neighbours: int,
    sharpness: float,
    projection: np.ndarray,
    train_vectors: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    latent_vectors = l2_normalize_rows(terms @ projection)
    scores = np.full(len(terms), 0.5)
    for block in slice_by_size(
        np.full(len(terms) if len(train_vectors) else 0, len(train_vectors)),
        _PRODUCTS_AT_ONCE,
    ):
        similarities = latent_vectors[block] @ train_vectors.T
        kth = max(len(train_vectors) - neighbours, 0)
        thresholds = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - _TIE_TOLERANCE,
            _TIE_TOLERANCE,
        )
        rows, neighbour_indices = np.divmod(
            np.flatnonzero(similarities >= thresholds[:, None]), len(train_vectors)
        )
        weights = similarities[rows, neighbour_indices] ** sharpness
        total_weight, positive_weight = (
            np.bincount(rows, values, len(similarities))
            for values in (weights, weights * labels[neighbour_indices])
        )
        np.divide(
            positive_weight, total_weight, out=scores[block], where=total_weight > 0
        )
    return scores * terms.any(axis=1)
