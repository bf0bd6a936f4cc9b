"""Word-level language identification for texts that may switch between languages."""

from collections import defaultdict
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewledger.llm.crf import MAX_MODEL_BYTES, ChainModel, split_words
from crewledger.llm.expressions import to_valid_utf8
from crewledger.llm.frames import expand_struct
from crewledger.llm.workers import make_batch_udf

UNDETERMINED = "und"

# Batches are split when text bytes times the number of languages exceeds this limit, which bounds the lattice size.
_LATTICE_BYTES = 20_000_000


def train_language_model(
    labelled: DataFrame, *, sample_chars: int = 4_000_000, seed: int = 0
) -> ChainModel:
    """Fit the model to a sample of the ``text`` and ``lang`` columns; no other column is read.

    ``sample_chars`` bounds the sample size and is split equally among the languages. Distinct texts are sampled by hash
    until a language's quota is filled, and the last one is truncated to fit. Rows with a null ``lang`` or a text
    without letters are ignored. If no rows remain, the model has no languages. Any number of languages is supported
    as long as the model fits in ``MAX_MODEL_BYTES``; a smaller sample gives a smaller model.
    """
    valid_df = labelled.select("lang", to_valid_utf8("text").alias("text"))
    valid_df = valid_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11) / 2.0**53
    stats_df = valid_df.groupBy("lang").agg(
        F.approx_count_distinct("text"), F.avg(F.octet_length("text"))
    )
    lang_stats = stats_df.limit(isqrt(MAX_MODEL_BYTES // 4) + 1).collect()
    if 4 * len(lang_stats) ** 2 > MAX_MODEL_BYTES:
        raise ValueError(
            f"The transitions between all values of lang take over {MAX_MODEL_BYTES} bytes"
        )

    texts_by_lang = defaultdict(list)
    if lang_stats:
        quota = sample_chars // len(lang_stats)
        sample_rates = (
            item
            for lang, n_texts, avg_bytes in lang_stats
            for item in (lang, (3 * quota / avg_bytes + 50) / n_texts)
        )
        sampled_df = valid_df.filter(
            sample_key < F.create_map(*map(F.lit, sample_rates))[F.col("lang")]
        ).distinct()
        window = Window.partitionBy("lang").orderBy(
            F.length("text") > quota, sample_key, "text"
        )
        with_offsets = sampled_df.withColumn(
            "before", F.sum(F.length("text")).over(window) - F.length("text")
        )
        remaining_chars = quota - F.col("before")
        for row in sorted(
            with_offsets.filter(remaining_chars > 0)
            .withColumn("text", F.left("text", remaining_chars.cast("int")))
            .collect()
        ):
            texts_by_lang[row.lang].append(row.text)
    return ChainModel.fit(texts_by_lang, seed)


def identify_languages(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Label every word of each ``text`` and add the ``lang_pred``, ``score`` and ``runs`` columns.

    ``runs`` lists the spans of ``n_words`` consecutive words in one ``lang``, in order. ``lang_pred`` is the language
    with the largest expected share of the words, with ties broken by code point order, and ``score`` is that share. A
    text that is null or has no letters is ``und`` with score 0, as is every text if the model has no languages. Rows
    are labelled independently and keep their other columns. Long texts are not truncated, and empty input gives an
    empty result.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(vars(model))
    result_type = "lang_pred string, score double, runs array<struct<lang: string, n_words: long>>"
    predict_udf = make_batch_udf(
        docs.sparkSession,
        result_type,
        lambda texts: _predict_languages(texts, ChainModel(**model_broadcast.value)),
    )
    return expand_struct(docs, predict_udf(to_valid_utf8("text")))


def _predict_languages(texts: pa.Array, model: ChainModel) -> pa.Array:
    if len(texts) > 1 and texts.nbytes * len(model.languages) > _LATTICE_BYTES:
        mid = len(texts) // 2
        return pa.concat_arrays(
            [
                _predict_languages(texts[:mid], model),
                _predict_languages(texts[mid:], model),
            ]
        )

    words = split_words(texts if model.languages else pa.repeat("", len(texts)))
    posteriors = model.posteriors(words) if len(words.indices) else np.zeros((0, 1))
    text_indices = np.repeat(np.arange(len(texts)), words.lengths)
    expected_counts = np.stack(
        [
            np.bincount(text_indices, lang_probs, len(texts))
            for lang_probs in posteriors.T
        ],
        axis=1,
    )
    lang_names = pa.array([*model.languages, UNDETERMINED])
    best_lang = np.where(
        words.lengths > 0, expected_counts.argmax(axis=1), len(model.languages)
    )
    score = np.minimum(
        expected_counts.max(axis=1) / np.maximum(words.lengths, 1), 1
    ).round(4)

    labels = posteriors.argmax(axis=1)
    run_starts = np.flatnonzero(
        np.diff(text_indices * len(lang_names) + labels, prepend=-1)
    )
    run_lengths = np.diff(run_starts, append=len(labels))
    runs = pa.StructArray.from_arrays(
        [lang_names.take(labels[run_starts]), run_lengths], ["lang", "n_words"]
    )
    runs_by_text = pa.ListArray.from_arrays(
        np.searchsorted(text_indices[run_starts], np.arange(len(texts) + 1)).astype(
            np.int32
        ),
        runs,
    )
    return pa.StructArray.from_arrays(
        [lang_names.take(best_lang), score, runs_by_text],
        ["lang_pred", "score", "runs"],
    )
