"""Jobs that run each operator with its production settings on full tables in a Parquet directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``embeddings``
(vec_id, embedding, label) and ``pages`` (page_id, url, html). Jobs that train a model hold out a fixed
fraction of the documents and flag those rows as ``held_out`` for evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from loanloom.llm.bpe import BytePairCodec
from loanloom.llm.embedding_dedup import find_near_duplicate_vectors
from loanloom.llm.jaccard_join import jaccard_join
from loanloom.llm.language_id import LanguageIdentifier, fit_language_identifier
from loanloom.llm.learned_index import build_index
from loanloom.llm.mixing import MixtureLevel, Mixture, build_mixture
from loanloom.llm.pitman_yor import fit_language_model
from loanloom.llm.quality import QualityClassifier, fit_quality_classifier
from loanloom.llm.rows import in_fold
from loanloom.llm.sharding import shard_rows
from loanloom.llm.warc import PAGE_ID_FIELD, REFERS_TO_PAGE_FIELD, read_warc, write_warc
from loanloom.runtime import new_scratch_location

MIN_QUALITY = 0.3
SHARDS = 16
NEIGHBOURS, TARGET_RECALL = 10, 0.98
TOKENIZER_FILE = "byte_bpe_50k.json"

# Training mixture settings. Sources not listed here default to the web domain.
SOURCES_BY_DOMAIN = {
    "books": ("src12", "src13", "src14", "src15", "src16"),
    "encyclopedias": ("src17", "src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.55, "books": 0.25, "encyclopedias": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}
OTHER_LANGUAGE_WEIGHT = 0.05


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a model trained on 80% of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold("doc_id", 5, 1)
    model = fit_language_model(documents.filter(~is_held_out))
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), within="label"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def build_training_mixture(documents: DataFrame) -> Mixture:
    """Build a mixture with the input's word count, weighted by domain and language and uniform across sources."""
    domain = lit("web")
    for name, sources in SOURCES_BY_DOMAIN.items():
        domain = when(col("source").isin(*sources), name).otherwise(domain)
    levels = [
        MixtureLevel(domain, DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    ]
    return build_mixture(documents, levels)


def mixture_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in the training mixture, with its epoch and the tokens taken."""
    schedule = build_training_mixture(
        read_table(spark, data_dir, "documents")
    ).documents
    return schedule.select(
        "doc_id", "lang", "source", "epoch", "token_offset", "n_tokens", "taken_tokens"
    )


def build_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    labels = read_table(spark, data_dir, "labels").filter(~_is_quality_holdout())
    return fit_quality_classifier(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the ``MIN_QUALITY`` threshold."""
    score = build_quality_classifier(spark, data_dir).score(col("text"))
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_quality_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def load_byte_pair_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    return BytePairCodec.load(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through the tokenizer, returning its token count and digests of the ids and decoded text."""
    codec = load_byte_pair_codec(spark)
    encoded = codec.encode(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "token_ids",
    )
    return codec.decode(encoded).selectExpr(
        "doc_id", "n_tokens", "ids_sha256", "sha2(text, 256) AS decoded_sha256"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, checksum and size in bytes, including a separator.

    Shards are balanced by row count. Adding a shard reassigns all rows, so ``grown_shard`` is null.
    """
    documents = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "bigint(octet_length(coalesce(text, ''))) + 1 AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return shard_rows(documents, SHARDS, order_by=["doc_id"]).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "row_number",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each record's metadata."""
    warc_dir = new_scratch_location(spark, "warc").uri
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return read_warc(spark, warc_dir).selectExpr(
        f"bigint(fields['{PAGE_ID_FIELD.lower()}']) AS page_id",
        "if(record_type = 'revisit', bigint(http_headers['content-length']), octet_length(payload)) AS payload_bytes",
        "substring_index(fields['warc-payload-digest'], ':', -1) AS payload_digest",
        "record_type",
        f"bigint(fields['{REFERS_TO_PAGE_FIELD.lower()}']) AS refers_to",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100, excluding the vector itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = build_index(embeddings)
    neighbours = index.search(
        embeddings.filter("vec_id % 100 = 0"),
        NEIGHBOURS,
        index.probes_for(TARGET_RECALL, NEIGHBOURS),
    )
    return neighbours.selectExpr(
        "query_id", "rank", "neighbour_id AS vec_id", "distance AS score"
    )


def build_language_identifier(spark: SparkSession, data_dir: str) -> LanguageIdentifier:
    return fit_language_identifier(
        read_table(spark, data_dir, "documents").filter(~_is_language_holdout())
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus."""
    prediction = build_language_identifier(spark, data_dir).predict(col("text"))
    predicted = read_table(spark, data_dir, "documents").select(
        "doc_id",
        _is_language_holdout().alias("held_out"),
        prediction.alias("prediction"),
    )
    return predicted.select("doc_id", "held_out", "prediction.*")


def _is_quality_holdout() -> Column:
    return in_fold("doc_id", 5, 0)


def _is_language_holdout() -> Column:
    return in_fold("doc_id", 4, 2)
