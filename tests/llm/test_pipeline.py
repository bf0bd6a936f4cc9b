"""Tests for the corpus pipeline stages, each run on the previous stage's output. The edge-case rows are synthetic."""

import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from crewledger.llm.bpe import decode_tokens
from crewledger.llm.queries import read_corpus_table, vocabulary
from crewledger.llm.simhash import find_near_duplicate_groups
from crewledger.sources.workspace import scratch_table, get_shared_folder
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_text,
    table,
    with_colliding_columns,
)
from tests.sessions import (
    NO_BROADCAST_SETTINGS,
    configured,
    get_dirty_sample_dir,
    leaving_no_scratch,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect_with_and_without_broadcast_joins(spark):
    stage_dfs = [read_corpus_table(spark, get_dirty_sample_dir(), "documents")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(
            scratch_table(stage(spark, stage_dfs[-1], get_dirty_sample_dir()))
        )
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
    raw, filtered, deduplicated, masked, mixed = (df.collect() for df in stage_dfs)

    assert set(deduplicated) < set(filtered) < set(raw) and len(filtered) > 0.7 * len(
        raw
    )
    assert not any("$$$" in row.text or len(row.text.split()) < 50 for row in filtered)
    assert {row.doc_id for row in deduplicated} == {
        row.component_id for row in find_near_duplicate_groups(stage_dfs[1]).collect()
    }
    assert len(masked) == len(deduplicated) and 0 < len(
        set(masked) - set(deduplicated)
    ) < 0.15 * len(masked)
    assert not any(re.search(r"\w@\w", row.text) for row in masked)
    assert all(row.n_chars == len(row.text) for row in set(masked) - set(deduplicated))
    assert set(mixed) <= set(masked) and max(Counter(mixed).values()) == 2
    word_counts = [
        sum(len(row.text.split()) for row in rows) for rows in (masked, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02)

    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    existing_paths = set(shared_dir.iterdir())
    with configured(spark, NO_BROADCAST_SETTINGS):
        encoded_df = corpus_pipeline.run(spark, get_dirty_sample_dir())
    assert set(shared_dir.iterdir()) - existing_paths == {
        Path(urlparse(file).path).parent for file in encoded_df.inputFiles()
    }
    decoded = (
        decode_tokens(encoded_df, vocabulary())
        .selectExpr("doc_id", "string(decoded)")
        .collect()
    )
    assert Counter(decoded) == Counter((row.doc_id, row.text) for row in mixed)


def test_failed_run_cleans_up_scratch_tables(spark, monkeypatch):
    stages = [
        ("kept", lambda _, docs_df, __: scratch_table(docs_df)),
        ("broken", lambda *_: 1 / 0),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with leaving_no_scratch(spark), pytest.raises(ZeroDivisionError):
        corpus_pipeline.run(spark, get_dirty_sample_dir())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(spark, name, stage):
    text_with_email = generate_text(1, 60) + " a@b.example"
    long_text = generate_text(2, 50_000)
    rows = [
        (None,) * 5,
        (-1, "", "en", "a", 0),
        *[(-2, text_with_email, None, None, None)] * 2,
        (None, long_text, "en", "a", 1),
    ]
    result_df = scratch_table(
        stage(
            spark,
            with_colliding_columns(table(spark, SCHEMA, rows)),
            get_dirty_sample_dir(),
        )
    )
    assert_colliding_columns_preserved(result_df)
    if name == "byte_bpe":
        result_df = decode_tokens(result_df, vocabulary()).selectExpr(
            "string(decoded) AS text"
        )
    expected = {
        "quality_rules": {text_with_email: 2, long_text: 1},
        "simhash_near_dedup": {"": 1, text_with_email: 1, long_text: 1},
        "pii": {None: 1, "": 1, generate_text(1, 60) + " [EMAIL]": 2, long_text: 1},
        "source_mixing": {text_with_email: 4, long_text: 1},
        "byte_bpe": {"": 2, text_with_email: 2, long_text: 1},
    }
    assert (
        Counter(row.text for row in result_df.select("text").collect())
        == expected[name]
    )
    assert (
        stage(spark, table(spark, SCHEMA, []), get_dirty_sample_dir()).collect() == []
    )
