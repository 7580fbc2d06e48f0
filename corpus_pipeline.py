"""Five-stage pipeline that turns raw documents into the token ids of a training mixture.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir``
holds the ``documents`` and ``labels`` tables used to train the two classifiers. Every stage but the
last preserves all input columns, including extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from loanloom.llm import queries
from loanloom.llm.jaccard_join import jaccard_join
from loanloom.llm.rows import deduplicate_by_id
from loanloom.llm.staging import Scratch, stage
from loanloom.operators.joins import semi_join_keys


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or match no known language. Ambiguous matches are kept."""
    return docs.filter(
        queries.build_language_identifier(spark, sf_dir).recognises(col("text"))
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that have no words or whose nearest-neighbour quality score is below the threshold."""
    return docs.filter(
        queries.build_quality_classifier(spark, sf_dir).score(col("text"))
        >= queries.MIN_QUALITY
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest id. Drop rows with a null id."""
    deduplicated_df = deduplicate_by_id(docs, "doc_id", "text", "lang", "source")
    canonical_ids = jaccard_join(deduplicated_df).filter("kept").select("doc_id")
    return semi_join_keys(
        deduplicated_df.select("doc_id", struct("*").alias("row")), canonical_ids
    ).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document, untruncated, once per epoch in which the mixture samples it."""
    return queries.build_training_mixture(docs).rows


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` for every row. Null or empty text has no tokens."""
    encoded_df = queries.load_byte_pair_codec(spark).encode(docs)
    return encoded_df.selectExpr(
        "doc_id", "bigint(size(token_ids)) AS n_tokens", "token_ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix_sources),
    ("bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_outputs = []
    *intermediate_stages, (final_name, final_transform) = STAGES
    with Scratch("corpus-stage") as scratch:
        for _, transform in intermediate_stages:
            docs = scratch.stage(transform(spark, docs, sf_dir))
            scratch.discard(*previous_outputs)
            previous_outputs = [docs]
        return stage(final_transform(spark, docs, sf_dir), f"corpus-{final_name}")
