"""Queries that run each corpus operator on a full table with production settings and report the results."""

import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from crewledger.llm import (
    bpe,
    collocations,
    embeddings,
    language,
    mixing,
    passages,
    pii,
    quality,
    scoring,
    simhash,
)
from crewledger.llm.chat import INSTRUCT, ChatTemplate
from crewledger.llm.expressions import WORD_PATTERN, null_to_empty, safe_divide
from crewledger.llm.identifiers import BASE_IDENTIFIER_PATTERNS
from crewledger.llm.workers import limit_arrow_batch_size
from crewledger.sources.workspace import scratch_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

# Documents are assigned to folds by the CRC32 of their id. One fold is held out from language model training.
FOLDS = 4
HELD_OUT_FOLD = 2

# Number of folds for the n-gram scoring model, assigned the same way.
SCORING_FOLDS = 10


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(docs, vocabulary(tokenizer_dir)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's deduplicated text and the number of sentences that duplicate an earlier passage."""
    deduplicated = passages.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_sentences", "n_removed", "removed_chars", "text"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it passes the filter, and the learned rule that rejects it, if any."""
    rule_results = train_and_apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "labels"),
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rule_results.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and count its language switches. Training excludes the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    model = language.train_language_model(docs.where(~held_out))
    predictions = language.identify_languages(docs.select("doc_id", "text"), model)
    n_switches = F.greatest(F.size("runs") - 1, F.lit(0)).cast("long")
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        n_switches.alias("n_switches"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's word count and target, and the words it contributes to the mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_metrics = docs.select(
        "doc_id", "source", word_count().alias("size"), prose_share().alias("quality")
    )
    mixed = mix_with_defaults(
        scratch_table(doc_metrics), F.col("size"), F.col("quality")
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate group and count of same-label neighbours with cosine similarity >= 0.98."""
    return embeddings.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, a digest of their offsets, and all redacted spans."""
    sanitised = pii.sanitise(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    kind_names = [pattern.name for pattern in BASE_IDENTIFIER_PATTERNS]
    return sanitised.select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in kind_names
        ),
        F.sha2(format_spans(filter_spans(*kind_names)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models. Training excludes the held-out fold."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % SCORING_FOLDS).eqNullSafe(0)
    model = scoring.CorpusModel(
        read_corpus_table(spark, data_dir, "documents"), ~held_out
    )
    count_exprs = ("n_tokens", "n_known", f"{model.totals.tokens}L AS train_tokens")
    return model.scores().selectExpr(
        "doc_id",
        "NOT trained AS held_out",
        *count_exprs,
        "base_score",
        "score",
        "perplexity",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, among phrases of two to five words that occur at least 100 times."""
    return collocations.mine_collocations(
        read_corpus_table(spark, data_dir, "documents")
    )


def train_and_apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn quality rules from the labelled documents and apply them to all documents."""
    statistics = quality.compute_text_statistics(docs)
    return quality.apply_quality_rules(
        statistics, quality.learn_quality_rules(statistics, labels)
    )


def vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the production BPE ranks from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return bpe.Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def mix_with_defaults(
    docs: DataFrame, size: Column, quality_weight: Column
) -> DataFrame:
    """Mix documents by ``size`` and ``quality_weight``, using the production source weights and budget."""
    source_weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix_sources(
        docs,
        source_weights,
        size=size,
        quality=quality_weight,
        budget=MIX_BUDGET,
        max_epochs=MAX_EPOCHS,
    )


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN))


def prose_share() -> Column:
    """Return a quality weight: the squared fraction of ``text`` that is not digits, symbols or runs of punctuation."""
    prose = F.regexp_replace(
        null_to_empty("text"), r"[0-9#*$%&|<>=_@{}\[\]]+|[!?.,;:-]{2,}", ""
    )
    return safe_divide(F.length(prose), F.length("text")) ** 2


def compute_transcript_digests(
    segments: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Parse formatted conversations and return, per ``conv_id``, counts and digests of the turns and of the text used for loss.

    Turns are parsed from the text alone. SHA-256 is sequential, so each conversation streams through one task in order.
    Only multi-block conversations need a shuffle for this; the others are already co-located right after formatting.
    """
    limit_arrow_batch_size(segments.sparkSession)
    fields_ddl = (
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, well_formed boolean"
    )
    schema = StructType([segments.schema["conv_id"], *DataType.fromDDL(fields_ddl)])
    row_type = pa.struct(to_arrow_schema(schema))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            key=itemgetter("conv_id"),
        )
        digests = (
            (conv_id, *_digest_chat(rows, template)) for conv_id, rows in conversations
        )
        while chunk := list(islice(digests, 1024)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    def compute_digests(df: DataFrame, partition_key: str) -> DataFrame:
        sorted_segments = df.repartition(partition_key).sortWithinPartitions(
            "conv_id", "segment"
        )
        return sorted_segments.select("conv_id", "text", "loss", "error").mapInArrow(
            digest_partition, schema
        )

    return compute_digests(segments.where("n_blocks = 1"), "block").union(
        compute_digests(segments.where("n_blocks > 1"), "conv_id")
    )


def _digest_chat(
    segments: Iterable[dict], template: ChatTemplate
) -> tuple[int, str, int, str, int, bool]:
    turns_hash, loss_hash = hashlib.sha256(), hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_errors = 0

    def iter_texts() -> Iterator[str]:
        nonlocal loss_chars, formatted_chars, n_errors
        for segment in segments:
            formatted_chars += len(segment["text"])
            n_errors += segment["error"] is not None
            if segment["loss"]:
                unescaped = template.unescape(segment["text"])
                loss_chars += len(unescaped)
                loss_hash.update(unescaped.encode())
            yield segment["text"]

    for role, text in template.parse(iter_texts()):
        n_turns += 1
        turns_hash.update(f"{role}\n{text}\n".encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        not n_errors,
    )
