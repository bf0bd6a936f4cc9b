"""Pipeline from raw documents to training tokens: filter, deduplicate, mask PII, mix sources and tokenize.

Each stage takes the Spark session, the previous stage's output and the source table directory. All stages except the
last preserve the input columns. Every stage processes long texts without truncation, passes extra columns through
regardless of their names, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.llm import bpe, mixing, pii, quality, queries, simhash
from crewledger.llm.frames import transform_column_subset
from crewledger.sources.workspace import IterationCheckpoint, job_scratch, scratch_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and texts rejected by rules learned from the ``labels`` table.

    Duplicate rows get the same result, and rows with a null id are evaluated like any other.
    """
    predictions = queries.train_and_apply_quality_rules(
        docs, queries.read_corpus_table(spark, sf_dir, "labels")
    )
    return quality.keep_good_documents(docs, predictions)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked when the SimHashes of their 3-word shingles are within Hamming distance 2. Null and empty
    texts form one cluster, null ids sort last, and exact duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal identifiers and the terms that reveal them, and update ``n_chars`` to match.

    All rows are kept, including duplicates, and null texts stay null.
    """
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.when(F.size("spans") > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        updates["n_chars"] = length.cast(docs.schema["n_chars"].dataType)
    return transform_column_subset(
        docs, list(updates), lambda df: pii.sanitise(df).withColumns(updates)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix, emitting each zero, one or two times with its original id.

    Texts without words are never sampled, null counts as a separate source, and duplicate rows get the same number
    of copies.
    """

    def resample(df: DataFrame) -> DataFrame:
        scored_df = scratch_table(
            df.withColumns(
                {"size": queries.word_count(), "quality": queries.prose_share()}
            )
        )
        return mixing.explode_copies(
            queries.mix_with_defaults(scored_df, F.col("size"), F.col("quality"))
        )

    return transform_column_subset(docs, ["doc_id", "source", "text"], resample)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, keeping duplicate rows. A null text has no tokens."""
    encoded = bpe.encode_texts(docs, queries.vocabulary())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long")).drop("text")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet in the shared directory.

    Once a stage is checkpointed, the previous checkpoint and the stage's scratch tables are deleted, so no unmasked
    copy remains. If a stage fails, all intermediate data is deleted.
    """
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    try:
        for _, stage in STAGES:
            with job_scratch(spark):
                docs = checkpoint.advance(stage(spark, docs, sf_dir))
    except BaseException:
        checkpoint.release()
        raise
    return docs
