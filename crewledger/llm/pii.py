"""Redact PII and the terms that could re-identify it, entirely in Spark SQL.

The protected entities are the identifiers found in the corpus. Masking one is not enough if the text still contains a
correlated term, such as a surname that only ever co-occurs with one address. Following C-sanitisation (Sánchez and
Batet, 2016), a term's disclosure of an entity is their pointwise mutual information (PMI), log p(entity | term) /
p(entity). The term reveals the entity when the PMI approaches the entity's information content, -log p(entity).

A directory listing can contain thousands of entities and terms, so pairs are counted only as a last resort. Terms that
rarely co-occur with any entity are pruned, entities found in the same set of texts are deduplicated, and a term whose
co-occurrences exactly match one entity's mentions is scored directly. The remaining pairs are counted with a tiled join.
None of these optimisations changes the result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewledger.llm.expressions import (
    sorted_array_contains,
    let,
    prefix_scan,
    to_valid_utf8,
    with_substring_index,
)
from crewledger.llm.frames import (
    select_with_keys,
    lookup_join,
    unused_column_name,
    expand_struct,
)
from crewledger.llm.identifiers import (
    BASE_IDENTIFIER_PATTERNS,
    IdentifierPattern,
    find_spans,
)
from crewledger.llm.tiling import tiled_join
from crewledger.operators.joins import broadcast_if_small, skew_join
from crewledger.sources.workspace import IterationCheckpoint, job_scratch, scratch_table

TERM_KIND = "term"
TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
TERM_PATTERN = f"[{TERM_CHARACTERS}]++"
REDACTION_PLACEHOLDER = "[REMOVED]"

# Relax bounds by this factor so that floating-point rounding cannot prune a term exactly at the threshold.
_TOLERANCE_FACTOR = 1 - 1e-9


@dataclass(frozen=True)
class RedactionPolicy:
    """Configuration for which identifiers to redact and how strictly.

    A term reveals an entity if it discloses at least 1 / ``strictness`` of its information content. They co-occur when a
    document contains both, at any distance, and must do so in ``min_support`` distinct texts, since any rare word correlates
    perfectly within a single text. ``taxonomy`` maps lowercase terms to broader ones; numbers of four or more digits are
    generalised to their first two. A revealing term identifies its entity in any text, so it is redacted ``everywhere``;
    disabling that preserves it in texts that do not mention the entity. ``block_rows`` is the number of entities and of
    terms per join tile; it bounds the work per task and does not affect results.
    """

    kinds: Sequence[IdentifierPattern] = BASE_IDENTIFIER_PATTERNS
    strictness: float = 1.1
    min_support: int = 3
    taxonomy: Mapping[str, str] = field(default_factory=dict)
    everywhere: bool = True
    block_rows: int = 256

    def __post_init__(self) -> None:
        if not self.kinds or self.strictness < 1:
            raise ValueError("A policy needs a kind and a strictness of 1 or more")

    def broader(self, term: Column) -> Column:
        """Return the generalisation of a lowercase term, or null if it has none."""
        masked_number = F.when(
            term.rlike("^[0-9]{4,}$"),
            F.rpad(F.substring(term, 1, 2), F.length(term), "#"),
        )
        entries = [F.lit(item) for entry in self.taxonomy.items() for item in entry]
        return (
            F.coalesce(F.create_map(*entries)[term], masked_number)
            if entries
            else masked_number
        )


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Redact PII from each ``text`` and add the redacted ``spans``, with offsets into the original text.

    Identifiers are replaced with their kind in brackets, such as ``[EMAIL]``. A term that reveals one is replaced, by
    default across the whole corpus, with its broader term if that is not also revealing, or else with ``[REMOVED]``. Spans
    have ``kind``, ``start`` and ``end`` in code points, and are ordered by kind (terms last), then by start.

    Null text stays null; null and empty texts have no spans. Long texts are processed in full, identical texts get
    identical results, all other columns are preserved, and empty input produces empty output.
    """
    checkpoint = IterationCheckpoint()
    with job_scratch(docs.sparkSession):
        grouped_terms = _find_terms_to_redact(
            _index_corpus(docs, policy), policy
        ).groupBy("version")
        terms_by_text = checkpoint.advance(
            grouped_terms.agg(F.sort_array(F.collect_set("term")).alias("terms"))
        )
    lookup_col = unused_column_name(docs)
    with_terms = lookup_join(
        docs, broadcast_if_small(terms_by_text), _text_version_key(), lookup_col
    )
    checkpoint.release()
    return expand_struct(
        with_terms, _redact_text(F.col("text"), F.col(lookup_col)["terms"], policy)
    ).drop(lookup_col)


def compute_term_disclosures(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Compute the metrics behind :func:`sanitise` for each pair of ``entity`` hash and ``term`` with enough support.

    ``disclosed`` (the PMI) and the entity's ``information`` are in bits, based on frequencies over all rows. ``reveals``
    flags pairs that meet the policy's threshold.
    """
    corpus = _index_corpus(docs, policy)
    mentions = _get_entity_mentions(corpus, policy)
    cooccurring_terms = _get_cooccurring_terms(corpus, mentions)
    terms = scratch_table(
        skew_join(
            cooccurring_terms, _count_terms(corpus, cooccurring_terms, policy), ["term"]
        )
    )
    return _score_disclosures(
        _join_terms_to_mentions(terms, mentions, policy), corpus.count(), policy
    )


def _text_version_key() -> dict[str, Column]:
    return {"version": F.unhex(F.md5("text"))}


def _with_identifier_spans(
    raw_text: Column, policy: RedactionPolicy, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to the text, as valid UTF-8, and its identifier spans."""
    return let(
        to_valid_utf8(raw_text),
        lambda text: let(
            find_spans(text, policy.kinds), lambda spans: func(text, spans)
        ),
    )


def _extract_terms(text: Column, policy: RedactionPolicy) -> Column:
    """Return the distinct terms in a text, along with their broader terms."""

    def add_broader_terms(terms: Column) -> Column:
        return F.array_union(
            terms, F.filter(F.transform(terms, policy.broader), F.isnotnull)
        )

    tokens = F.array_distinct(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0))
    return let(F.transform(tokens, F.lower), add_broader_terms)


def _index_corpus(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Materialise each row's distinct ``entities`` and ``terms`` in one scan, keyed by its text hash, ``version``."""

    def hash_entity(span: Column) -> Column:
        return F.xxhash64(span["kind"], F.lower(F.translate(span["value"], " ()-", "")))

    entities = _with_identifier_spans(
        F.col("text"),
        policy,
        lambda _, spans: F.array_distinct(F.transform(spans, hash_entity)),
    )
    terms = _extract_terms(to_valid_utf8("text"), policy)
    return scratch_table(
        select_with_keys(
            docs, _text_version_key(), entities.alias("entities"), terms.alias("terms")
        )
    )


def _find_terms_to_redact(corpus: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return the (``version``, ``term``) pairs to redact. The result may contain duplicates."""
    corpus_rows = corpus.count()
    mentions = _deduplicate_entities(_get_entity_mentions(corpus, policy))
    cooccurring_terms = _get_cooccurring_terms(corpus, mentions)
    # Lower bound for pruning: even in the best case, an entity that never occurs without the term, they must share this many rows.
    min_joint_rows = F.col("term_rows") * (F.col("term_rows") / corpus_rows) ** (
        policy.strictness - 1
    )
    candidates = _count_terms(corpus, cooccurring_terms, policy).filter(
        F.col("beside_rows") >= min_joint_rows * _TOLERANCE_FACTOR
    )

    entity_digests = mentions.selectExpr(
        "texts", "entity_rows AS beside_rows", "entity_rows"
    ).distinct()
    reveals_by_digest = (
        _disclosure_metrics(F.col("beside_rows"), corpus_rows, policy)["reveals"]
        .eqNullSafe(True)
        .alias("proven")
    )
    with_digest_match = skew_join(
        candidates, entity_digests, ["texts", "beside_rows"], "left"
    )
    terms = scratch_table(
        skew_join(
            cooccurring_terms,
            with_digest_match.select(
                "term", "term_rows", "beside_rows", reveals_by_digest
            ),
            ["term"],
        )
    )

    upper_bound = _disclosure_metrics(
        F.least("entity_rows", "beside_rows"), corpus_rows, policy
    )
    pairs = _join_terms_to_mentions(
        terms.filter("NOT proven"), mentions, policy
    ).filter(upper_bound["reveals"])
    revealing_pairs = _score_disclosures(pairs, corpus_rows, policy).filter("reveals")
    confirmed_terms = terms.filter("proven").select("version", "term")
    if not policy.everywhere:
        return confirmed_terms.union(
            skew_join(pairs, revealing_pairs, ["entity", "term"]).select(
                "version", "term"
            )
        )
    terms_to_redact = broadcast_if_small(
        confirmed_terms.select("term").union(revealing_pairs.select("term")).distinct()
    )
    return _explode_terms(corpus).join(terms_to_redact, "term", "left_semi")


def _get_entity_mentions(corpus: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return one row per distinct text and ``entity`` with enough support, with the text's ``copies`` and ``entity_rows``."""
    exploded = corpus.select("version", F.explode("entities").alias("entity"))
    mention_counts = exploded.groupBy("version", "entity").agg(
        F.count("*").alias("copies")
    )
    mentions = scratch_table(mention_counts)
    return scratch_table(
        skew_join(
            mentions,
            _count_with_min_support(mentions, ["entity"], "entity_rows", policy),
            ["entity"],
        )
    )


def _deduplicate_entities(mentions: DataFrame) -> DataFrame:
    """Keep the mentions of one entity per group found in exactly the same texts, since the same terms reveal them all.

    A recurring list of addresses is then joined to the terms of its texts once, rather than once per address.
    """
    digests = mentions.groupBy("entity", "entity_rows").agg(_text_set_digest())
    representatives = digests.groupBy("texts", "entity_rows").agg(
        F.min("entity").alias("entity")
    )
    return scratch_table(
        skew_join(mentions, representatives.select("entity", "texts"), ["entity"])
    )


def _text_set_digest() -> Column:
    return F.bit_xor(F.xxhash64("version")).alias("texts")


def _get_cooccurring_terms(corpus: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return one row per ``term`` of each distinct text that mentions an entity, with the text's ``copies``."""
    text_copies = mentions.select("version", "copies").distinct()
    texts = skew_join(corpus.filter("size(entities) > 0"), text_copies, ["version"])
    return scratch_table(_explode_terms(texts, "copies").distinct())


def _count_terms(
    corpus: DataFrame, cooccurring_terms: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """For each ``term`` in enough texts with a mention, return a digest of those ``texts``, their row count and total ``term_rows``."""
    supported_terms = _count_with_min_support(
        cooccurring_terms, ["term"], "beside_rows", policy, _text_set_digest()
    )
    return supported_terms.join(
        _explode_terms(corpus).groupBy("term").agg(F.count("*").alias("term_rows")),
        "term",
    )


def _join_terms_to_mentions(
    terms: DataFrame, mentions: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Join each term to every entity mention in the same text."""
    term_counts = terms.select("version", "term", "term_rows", "beside_rows")
    return tiled_join(term_counts, mentions.drop("texts"), "version", policy.block_rows)


def _count_with_min_support(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    policy: RedactionPolicy,
    *extra_aggs: Column,
) -> DataFrame:
    """Count corpus rows and compute ``extra_aggs`` for each key found in at least ``min_support`` distinct texts."""
    counts = df.groupBy(*keys).agg(
        F.sum("copies").alias(name), F.count("*").alias("support"), *extra_aggs
    )
    return counts.filter(F.col("support") >= policy.min_support).drop("support")


def _explode_terms(corpus: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each corpus row into one row per distinct ``term``."""
    return corpus.select("version", *extra_cols, F.explode("terms").alias("term"))


def _score_disclosures(
    pairs: DataFrame, corpus_rows: int, policy: RedactionPolicy
) -> DataFrame:
    pair_counts = _count_with_min_support(
        pairs, ["entity", "entity_rows", "term", "term_rows"], "joint_rows", policy
    )
    metrics = _disclosure_metrics(F.col("joint_rows"), corpus_rows, policy)
    return pair_counts.withColumns(metrics).select("entity", "term", *metrics)


def _disclosure_metrics(
    joint_rows: Column, corpus_rows: int, policy: RedactionPolicy
) -> dict[str, Column]:
    """Return the PMI, information content and ``reveals`` flag for a term and entity co-occurring in ``joint_rows`` rows."""
    information = F.log2(corpus_rows / F.col("entity_rows"))
    pmi = information + F.log2(joint_rows / F.col("term_rows"))
    reveals = (pmi > 0) & (pmi * policy.strictness >= information)
    return {"disclosed": pmi, "information": information, "reveals": reveals}


def _redact_text(
    raw_text: Column, revealing_terms: Column, policy: RedactionPolicy
) -> Column:
    def is_revealing(token: Column) -> Column:
        return sorted_array_contains(
            F.lower(token), revealing_terms
        ) | sorted_array_contains(policy.broader(F.lower(token)), revealing_terms)

    def get_replacement(span: Column) -> Column:
        broader_term = policy.broader(F.lower(span["value"]))
        term_replacement = F.coalesce(
            F.when(~sorted_array_contains(broader_term, revealing_terms), broader_term),
            F.lit(REDACTION_PLACEHOLDER),
        )
        return F.when(span["kind"] == TERM_KIND, term_replacement).otherwise(
            F.format_string("[%s]", F.upper(span["kind"]))
        )

    def build_result(text: Column, identifier_spans: Column, edits: Column) -> Column:
        term_spans = F.filter(edits["span"], lambda span: span["kind"] == TERM_KIND)
        spans = F.transform(
            F.concat(identifier_spans, term_spans),
            lambda span: span.dropFields("value"),
        )
        redacted_text = F.when(
            F.size(edits) > 0, _apply_edits(text, edits, get_replacement)
        ).otherwise(raw_text)
        return F.struct(redacted_text.alias("text"), spans.alias("spans"))

    def redact(text: Column, identifier_spans: Column) -> Column:
        term_spans = find_spans(
            F.when(revealing_terms.isNotNull(), text),
            [IdentifierPattern(TERM_KIND, TERM_PATTERN, is_revealing)],
        )
        return let(
            _spans_to_edits(F.concat(identifier_spans, term_spans)),
            lambda edits: build_result(text, identifier_spans, edits),
        )

    return _with_identifier_spans(raw_text, policy, redact)


def _spans_to_edits(spans: Column) -> Column:
    """Return each outermost ``span`` in text order, with ``after`` set to the maximum end offset of the preceding spans."""

    def add_sort_key(span: Column, i: Column) -> Column:
        return F.struct(span["start"], -span["end"], i, span.alias("span"))

    def drop_nested_spans(sorted_spans: Column, max_ends: Column) -> Column:
        def to_edit(span: Column, i: Column) -> Column:
            return F.struct(
                span.alias("span"),
                F.coalesce(F.get(max_ends, i - 1), F.lit(0)).alias("after"),
            )

        return F.filter(
            F.transform(sorted_spans, to_edit),
            lambda edit: edit["span"]["end"] > edit["after"],
        )

    return let(
        F.sort_array(F.transform(spans, add_sort_key))["span"],
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: drop_nested_spans(sorted_spans, max_ends),
        ),
    )


def _apply_edits(
    text: Column, edits: Column, replacement: Callable[[Column], Column]
) -> Column:
    def rebuild_text(substring: Callable[[Column, Column], Column]) -> Column:
        def render_edit(edit: Column) -> Column:
            return F.concat(
                substring(edit["after"], edit["span"]["start"]),
                replacement(edit["span"]),
            )

        suffix = F.substr(text, F.element_at(edits, -1)["span"]["end"] + 1)
        return F.concat(F.array_join(F.transform(edits, render_edit), ""), suffix)

    return with_substring_index(text, rebuild_text)
