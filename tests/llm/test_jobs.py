"""Integration tests for the corpus jobs and pipeline, run against the sample tables."""

import hashlib
import os
import struct
import zlib
from collections import Counter
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from loanloom.llm import queries, queries_sql
from tests.llm.support import documents, split_words
from tests.support import assert_matches_sql, assert_rows_equal, started_together

EXPECTED_SCHEMAS = {
    queries.language_model_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double,perplexity:double",
    corpus_pipeline.run: "doc_id:bigint,n_tokens:bigint,token_ids:array<int>",
    queries.embedding_duplicates: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.similar_documents: "doc_id:bigint,n_shingles:bigint,component_id:bigint,n_links:bigint,kept:boolean",
    queries.mixture_schedule: "doc_id:bigint,lang:string,source:string,epoch:int,token_offset:bigint,"
    "n_tokens:bigint,taken_tokens:bigint",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.token_digests: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.document_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
    "grown_shard:int,row_number:bigint",
    queries.archived_pages: "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,"
    "refers_to:bigint",
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double,bits_per_byte:double",
}
DOCUMENT_COLUMNS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def corpus(data_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def quality(data_dir) -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    with started_together(
        {job: partial(job, spark, data_dir) for job in EXPECTED_SCHEMAS}
    ) as futures:
        yield lambda job: futures[job].result()


def hash_bucket(key: int, n_buckets: int) -> int:
    return zlib.crc32(str(key).encode()) % n_buckets


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS, ids=lambda job: job.__name__)
def test_job_returns_expected_schema(result_of, job):
    assert result_of(job).schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[job]}>"


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.similar_documents, queries_sql.SIMILAR_DOCUMENTS),
        (queries.embedding_duplicates, queries_sql.EMBEDDING_DUPLICATES),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
    ],
    ids=["documents", "embeddings", "pages"],
)
def test_job_matches_reference_sql(result_of, data_dir, job, sql):
    assert_matches_sql(result_of(job), sql, data_dir)


def test_language_model_beats_unigram_baseline_on_held_out_documents(result_of, corpus):
    rows = result_of(queries.language_model_scores).collect()
    token_counts = {
        doc_id: len(split_words(row["text"])) + 1 for doc_id, row in corpus.items()
    }
    assert {row[:3] for row in rows} == {
        (doc_id, hash_bucket(doc_id, 5) == 1, n_tokens)
        for doc_id, n_tokens in token_counts.items()
    }
    assert {row.train_tokens for row in rows} == {
        sum(row.n_known for row in rows if not row.held_out)
    }
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9


def test_language_and_quality_classifiers_are_accurate_on_held_out_documents(
    result_of, corpus, quality
):
    language_preds = {
        row.doc_id: row for row in result_of(queries.document_languages).collect()
    }
    quality_preds = {
        row.doc_id: row for row in result_of(queries.quality_scores).collect()
    }
    assert {doc_id: row.held_out for doc_id, row in language_preds.items()} == {
        doc_id: hash_bucket(doc_id, 4) == 2 for doc_id in corpus
    }
    assert {doc_id: row.held_out for doc_id, row in quality_preds.items()} == {
        doc_id: hash_bucket(doc_id, 5) == 0 for doc_id in corpus
    }
    assert (
        np.mean(
            [
                row.lang_pred == corpus[doc_id]["lang"]
                for doc_id, row in language_preds.items()
                if row.held_out
            ]
        )
        > 0.98
    )
    assert (
        np.mean(
            [
                quality_preds[doc_id].predicted == label
                for doc_id, label in quality.items()
                if quality_preds[doc_id].held_out
            ]
        )
        > 0.96
    )


def test_token_digests_match_reference_tokenizer_and_source_text(
    result_of, corpus, encode
):
    def compute_digests(text: str) -> tuple:
        token_ids = encode(text)
        packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
        return (
            len(token_ids),
            hashlib.sha256(packed_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    assert_rows_equal(
        result_of(queries.token_digests),
        [(doc_id, *compute_digests(row["text"])) for doc_id, row in corpus.items()],
    )


def test_shards_contain_every_document_with_checksum(result_of, corpus):
    rows = result_of(queries.document_shards).collect()
    text_bytes = {doc_id: row["text"].encode() for doc_id, row in corpus.items()}
    assert {row[:4] for row in rows} == {
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in text_bytes.items()
    }
    assert sorted(row.slot * 16 + row.shard for row in rows) == list(range(len(corpus)))


def test_mixture_matches_domain_weights(result_of, corpus):
    tokens_by_source = Counter()
    for row in result_of(queries.mixture_schedule).collect():
        tokens_by_source[row.source] += row.taken_tokens
    assert tokens_by_source.total() == sum(
        len(split_words(row["text"])) for row in corpus.values()
    )
    for domain, sources in queries.SOURCES_BY_DOMAIN.items():
        assert sum(map(tokens_by_source.get, sources)) == pytest.approx(
            queries.DOMAIN_WEIGHTS[domain] * tokens_by_source.total(), abs=1
        )


def test_nearest_neighbour_recall_is_at_least_90_percent(result_of, data_dir):
    embeddings = pq.read_table(f"{data_dir}/embeddings.parquet")
    vec_ids = embeddings["vec_id"].to_numpy()
    vectors = np.array(embeddings["embedding"].to_pylist())
    distances = {
        query_id: np.linalg.norm(vectors - query_vector, axis=1)
        for query_id, query_vector in zip(vec_ids, vectors)
        if query_id % 100 == 0
    }
    true_neighbours = {
        query_id: np.argsort(query_distances)[1:11]
        for query_id, query_distances in distances.items()
    }
    rows = result_of(queries.nearest_embeddings).collect()
    assert len(rows) == 10 * len(true_neighbours)
    assert (
        np.mean([row.vec_id in vec_ids[true_neighbours[row.query_id]] for row in rows])
        >= 0.9
    )


def test_pipeline_tokenizes_quality_filtered_deduplicated_mixture(
    result_of, corpus, quality, encode
):
    rows = result_of(corpus_pipeline.run).collect()
    doc_counts = Counter(row.doc_id for row in rows)
    assert len(doc_counts) > 0.6 * len(corpus) and set(doc_counts.values()) == {1, 2}
    assert all(row.token_ids == encode(corpus[row.doc_id]["text"]) for row in rows)
    assert sum(quality.get(doc_id) == 0 for doc_id in doc_counts) <= 2
    component_ids = [
        row.component_id
        for row in result_of(queries.similar_documents).collect()
        if row.doc_id in doc_counts
    ]
    assert len(set(component_ids)) == len(doc_counts)


def test_language_filter_keeps_ambiguous_texts_and_drops_unseen_scripts(
    spark, data_dir
):
    # These texts are synthetic test data.
    docs_df = documents(
        spark,
        enumerate(["A.", "De.", "This.", "слово за словом " * 20, "日本語の文章" * 20]),
    )
    assert_rows_equal(
        corpus_pipeline.keep_known_languages(spark, docs_df, data_dir).select("doc_id"),
        zip(range(3)),
    )


@pytest.fixture(scope="module")
def stage_results(spark, data_dir, corpus, quality):
    """Run each stage on edge-case and empty input, recording whether it preserves the schema and which IDs it returns."""
    high_quality_texts = [
        corpus[doc_id]["text"]
        for doc_id, label in quality.items()
        if label == 1 and corpus[doc_id]["n_chars"] > 2_000
    ]
    texts = {
        1: high_quality_texts[0],
        2: high_quality_texts[0] + " more",
        3: None,
        4: "",
        5: "12 34",
        6: "\n".join(high_quality_texts[1:]),
    }
    texts |= {
        7: high_quality_texts[1].upper().replace(" ", "!! "),
        None: high_quality_texts[2],
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*texts.items(), (1, high_quality_texts[0])]
    ]

    def run_stage(stage_fn, input_rows: list) -> tuple[bool, Counter]:
        input_df = documents(spark, input_rows, DOCUMENT_COLUMNS)
        result_df = stage_fn(spark, input_df, data_dir)
        return result_df.dtypes == input_df.dtypes, Counter(
            row.doc_id for row in result_df.collect()
        )

    cases = {
        (name, bool(input_rows)): partial(run_stage, stage_fn, input_rows)
        for name, stage_fn in corpus_pipeline.STAGES
        for input_rows in (rows, [])
    }
    with started_together(cases) as futures:
        yield futures


@pytest.mark.parametrize(
    ("name", "kept", "undecided"),
    [
        ("language_id", [1, 1, 2, 6, 7, None], []),
        ("quality", [1, 1, 2, 6, None], [5]),
        ("near_duplicates", [1, 3, 4, 5, 6, 7], []),
        ("mixing", [1, 1, 2, 5, 6, 7, None], []),
        ("bpe", [1, 1, 2, 3, 4, 5, 6, 7, None], []),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    stage_results, name, kept, undecided
):
    preserves_schema, doc_counts = stage_results[name, True].result()
    assert preserves_schema == (name != "bpe") and doc_counts - Counter(
        undecided
    ) == Counter(kept)
    assert stage_results[name, False].result() == (preserves_schema, Counter())
