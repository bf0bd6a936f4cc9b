"""Quality filtering with two fixed rules and a decision list learned from labelled documents, entirely in Spark SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.llm.decision_list import DecisionList, learn_decision_list
from crewledger.llm.expressions import (
    WORD_PATTERN,
    count_characters,
    let,
    null_to_empty,
    safe_divide,
    words,
)
from crewledger.llm.frames import select_with_keys, anti_join
from crewledger.operators.joins import broadcast_if_small, skew_join
from crewledger.sources.workspace import scratch_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = r"#*$%&|<>"

# Ratio features available to the rules, as (numerator, denominator) count columns.
FEATURES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, a hash of its ``text`` as ``version``, and the text's counts and ``FEATURES``.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words`` counts words covered
    by a repeated trigram. All counts and features are zero for null or empty text. Texts are scanned once and never
    shuffled; the result is materialised because both training and filtering read it. Long texts are processed in full,
    and empty input produces empty output.
    """
    counts = select_with_keys(
        docs, _document_keys(), F.inline(F.array(let(null_to_empty("text"), _counts)))
    )
    features = {
        name: safe_divide(F.col(numerator), F.col(denominator))
        for name, (numerator, denominator) in FEATURES.items()
    }
    return scratch_table(counts).withColumns(features)


def learn_quality_rules(
    statistics: DataFrame, labels: DataFrame, **settings: float
) -> DecisionList:
    """Learn rules that reject bad documents from ``labels`` of ``doc_id`` and ``quality``, where 0 is bad and 1 is good.

    All labelled documents are used. Null ids and labels are ignored. Multiple labels for a document are resolved by majority
    vote, with ties treated as good. No rules are learned if either class is empty. See :func:`learn_decision_list` for settings.
    """
    majority_labels = labels.groupBy("doc_id").agg(
        (F.avg("quality") < 0.5).alias("bad")
    )
    examples = skew_join(statistics, majority_labels, ["doc_id"])
    return learn_decision_list(
        examples, [*FEATURES, "n_words"], F.col("bad"), **settings
    )


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed`` for short or repetitive texts, the first matching learned ``rule``, and the ``kept`` flag."""
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    evaluated = statistics.withColumns(
        {"base_failed": base_failed, "rule": rules.first_match()}
    )
    return evaluated.withColumn("kept", F.expr("NOT base_failed AND rule IS NULL"))


def keep_good_documents(docs: DataFrame, rule_results: DataFrame) -> DataFrame:
    """Filter out the rows rejected by :func:`apply_quality_rules`, preserving all columns and duplicate rows."""
    rejected_keys = rule_results.filter("NOT kept").select(*_document_keys()).distinct()
    return anti_join(docs, broadcast_if_small(rejected_keys), _document_keys())


def _document_keys() -> dict[str, Column]:
    return {"doc_id": F.col("doc_id"), "version": F.xxhash64("text")}


def _counts(text: Column) -> Column:
    def build_counts(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": count_characters(text, SYMBOLS),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": F.size(lines),
            "n_upper": count_characters(text, r"\p{Lu}"),
            "n_digits": count_characters(text, "0-9"),
            "n_punctuation": count_characters(text, r"\p{P}"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        words(text),
        lambda tokens: let(lines_with_words, lambda lines: build_counts(tokens, lines)),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting by 64-bit hash makes duplicate n-grams adjacent."""

    def hash_ngram(start: Column) -> Column:
        ngram_tokens = (
            F.get(tokens, start + offset) for offset in range(REPEAT_WINDOW)
        )
        return F.struct(F.xxhash64(*ngram_tokens).alias("hash"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["hash"] == F.get(ngrams, i - 1)["hash"]) | (
                ngram["hash"] == F.get(ngrams, i + 1)["hash"]
            )

        starts = F.filter(ngrams, is_duplicate)["start"]
        positions = F.transform(
            starts, lambda start: F.sequence(start, start + (REPEAT_WINDOW - 1))
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    last_start = F.size(tokens) - REPEAT_WINDOW
    sorted_ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), last_start), hash_ngram)
    )
    return F.when(last_start > 0, let(sorted_ngrams, count_covered_words)).otherwise(0)
