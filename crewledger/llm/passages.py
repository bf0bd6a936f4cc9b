"""Substring deduplication: remove sentences that duplicate an earlier passage in the corpus."""

import operator
import re
from collections.abc import Iterator
from itertools import accumulate, chain, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crewledger.llm.expressions import let, nulls_last, to_valid_utf8
from crewledger.llm.frames import (
    select_with_keys,
    lookup_join,
    unused_column_name,
    expand_struct,
)
from crewledger.llm.sentence_spans import SpanRule, split_sentences
from crewledger.llm.workers import make_batch_udf, limit_arrow_batch_size
from crewledger.operators.joins import broadcast_if_small

WORD_WITH_SPACE_PATTERN = re.compile(r"\S+\s*")

# Span extraction needs about 30x the text size in memory, so batches are split into chunks of this size.
_MAX_SEARCH_BYTES = 1024 * 1024

_SPANS_SCHEMA = pa.schema(
    [
        ("high", pa.int64()),
        ("low", pa.int32()),
        ("place", pa.int64()),
        ("version", pa.int64()),
        ("start", pa.int32()),
        ("end", pa.int32()),
    ]
)
_RESULT_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("n_sentences", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed_chars", pa.int64()),
    ]
)


def remove_repeated_passages(
    docs: DataFrame, rule: SpanRule = SpanRule(), *, lot_size: int = 500_000
) -> DataFrame:
    """Remove from each ``text`` every span that already occurs earlier in that text or under a lower ``doc_id``.

    If a span partly covers a sentence, only the covered words are removed. Adds ``n_sentences`` (the original count),
    ``n_removed`` (sentences fully or partly removed) and ``removed_chars``.

    Only hashes are compared across the corpus, in one shuffle. Each task first finds duplicates locally, in shards of about
    ``lot_size`` spans, which affects only memory and speed. These known duplicates are salted to avoid skew, so however
    many documents share a passage, its shuffle key receives just one row per shard.

    All rows are preserved, even if their text becomes empty. Null text stays null, and a null ``doc_id`` sorts last.
    Different texts with the same ``doc_id`` are ordered by hash, and duplicate rows get identical results. Long texts
    are processed in full, and empty input produces empty output.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    doc_keys = {"place": nulls_last("doc_id"), "version": F.xxhash64("text")}
    texts = select_with_keys(docs, doc_keys, to_valid_utf8("text").alias("text"))
    schema = from_arrow_schema(_SPANS_SCHEMA).add("again", "boolean")
    spans = texts.mapInArrow(
        lambda batches: map(
            _mark_duplicate_spans, _iter_span_shards(batches, rule, lot_size)
        ),
        schema,
    )

    salt = F.when(F.col("again"), F.xxhash64(*doc_keys))
    doc_rank = F.rank().over(Window.partitionBy("high", "low", salt).orderBy(*doc_keys))
    duplicates = spans.withColumn("holder", doc_rank).where("again OR holder > 1")
    ranges = _merged(F.collect_set(F.struct("start", "end")))
    ranges_by_doc = broadcast_if_small(
        duplicates.groupBy(*doc_keys).agg(ranges.alias("ranges"))
    )

    lookup_col = unused_column_name(docs)
    result_type = "text string, n_sentences long, n_removed long, removed_chars long"
    remove_ranges_udf = make_batch_udf(spark, result_type, _remove_ranges_batch)
    udf_input = F.struct(
        F.make_valid_utf8("text").alias("text"),
        F.col(lookup_col)["ranges"].alias("ranges"),
    )
    return expand_struct(
        lookup_join(docs, ranges_by_doc, doc_keys, lookup_col),
        remove_ranges_udf(udf_input),
    ).drop(lookup_col)


def _iter_span_shards(
    batches: Iterator[pa.RecordBatch], rule: SpanRule, lot_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans in shards, flushing once a shard reaches ``lot_size``. A text is never split across shards."""
    shard = []
    for batch in chain.from_iterable(map(_split_batch, batches)):
        spans = rule.spans(batch["text"])
        doc_order, text_hash = (
            batch[name].take(spans.text) for name in ("place", "version")
        )
        shard.append(
            pa.record_batch(
                [spans.high, spans.low, doc_order, text_hash, spans.start, spans.end],
                _SPANS_SCHEMA,
            )
        )
        if sum(map(len, shard)) >= lot_size:
            yield pa.concat_batches(shard)
            shard = []
    if shard:
        yield pa.concat_batches(shard)
    pa.default_memory_pool().release_unused()


def _split_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    mid = len(batch) // 2
    return (
        [*_split_batch(batch[:mid]), *_split_batch(batch[mid:])]
        if mid and batch.nbytes > _MAX_SEARCH_BYTES
        else [batch]
    )


def _mark_duplicate_spans(lot: pa.RecordBatch) -> pa.RecordBatch:
    """Flag all but the earliest span of each hash as ``again``, and deduplicate spans from identical input rows."""
    columns = [
        lot[name].to_numpy() for name in ("high", "low", "place", "version", "start")
    ]
    _, group_ids, group_sizes = np.unique(
        columns[0], return_inverse=True, return_counts=True
    )
    candidates = np.flatnonzero(group_sizes[group_ids] > 1)
    order = candidates[np.lexsort([column[candidates] for column in reversed(columns)])]
    equals_previous = np.array(
        [column[order[1:]] == column[order[:-1]] for column in columns]
    )
    is_duplicate_hash, is_duplicate_row = np.zeros((2, len(lot)), bool)
    is_duplicate_hash[order[1:]], is_duplicate_row[order[1:]] = equals_previous[:2].all(
        axis=0
    ), equals_previous.all(axis=0)
    return lot.append_column("again", pa.array(is_duplicate_hash)).filter(
        pa.array(~is_duplicate_row)
    )


def _merged(ranges: Column) -> Column:
    """Merge overlapping ranges. With starts and ends sorted separately, a gap is where a start exceeds the previous end."""

    def merge_sorted_bounds(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts, merged_ends, lambda start, end: F.array(start, end)
        )

    starts = F.sort_array(ranges["start"])
    ends = F.sort_array(ranges["end"])
    return let(
        F.array(starts, ends), lambda bounds: merge_sorted_bounds(bounds[0], bounds[1])
    )


def _remove_ranges_batch(rows: pa.StructArray) -> pa.Array:
    return pa.array(
        [_remove_ranges(row["text"], row["ranges"]) for row in rows.to_pylist()],
        _RESULT_TYPE,
    )


def _remove_ranges(
    text: str | None, ranges: list[list[int]] | None
) -> tuple[str | None, int, int, int]:
    if text is None:
        return None, 0, 0, 0
    sentences = split_sentences(text)
    cleaned_sentences = _remove_word_ranges(sentences, ranges) if ranges else sentences
    cleaned_text = "".join(cleaned_sentences)
    return (
        cleaned_text,
        len(sentences),
        sum(map(operator.ne, sentences, cleaned_sentences)),
        len(text) - len(cleaned_text),
    )


def _remove_word_ranges(sentences: list[str], ranges: list[list[int]]) -> list[str]:
    """Remove the words in ``ranges``, with their trailing whitespace. Word indices are relative to the whole text."""
    word_offsets = [0, *accumulate(len(sentence.split()) for sentence in sentences)]
    keep_mask = bytearray([True]) * word_offsets[-1]
    for start, end in ranges:
        keep_mask[start:end] = bytes(end - start)

    def apply_mask(sentence: str, mask: bytearray) -> str:
        if False not in mask:
            return sentence
        return (
            "".join(compress(WORD_WITH_SPACE_PATTERN.findall(sentence), mask))
            if True in mask
            else ""
        )

    return [
        apply_mask(sentence, keep_mask[start:end])
        for sentence, (start, end) in zip(sentences, pairwise(word_offsets))
    ]
