"""Information-theoretic sanitisation of personal data, using only DataFrame functions.

Masking an address is not enough if the name next to it allows re-identification. Following Sánchez
and Batet (2016), corpus statistics estimate how much a term t discloses about a protected entity c:

    disclosure = PMI(c; t) / IC(c) = log(N n(c, t) / (n(c) n(t))) / log(N / n(c))

N is the total document count, n(c) and n(t) are the document frequencies of the entity and the
term, and n(c, t) counts documents where they co-occur at any distance. A disclosure of 1 means the
term fully reveals the entity.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.frames import unique_column_name, with_column_evaluated_once
from moodwire.llm.detectors import DETECTORS, Detector
from moodwire.llm.expressions import (
    chunk_text,
    substring_from_chunks,
    let,
    find_match_spans,
    find_matches,
    prefix_scan,
    text_or_empty,
)
from moodwire.operators.joins import join_skewed
from moodwire.workspace import materialized

TERM_KIND = "term"

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_TERM_CHARACTER}++"


@dataclass(frozen=True)
class RedactionPolicy:
    """The entity detectors and disclosure thresholds used for redaction.

    Terms are lower-cased runs of letters and digits. A term is risky if its disclosure of some
    entity exceeds `max_disclosure` and they co-occur in at least `min_support` differently worded
    documents; duplicates count once towards support. A risky term is generalised to its first
    `kept_chars` characters, as in `90*`, or fully masked if the generalised form is also risky.

    By default, risky terms are sanitised in all texts, so a name is redacted even where its address
    is absent. Set `all_texts` to False to skip texts with no detected entity.
    """

    detectors: Sequence[Detector] = DETECTORS
    max_disclosure: float = 0.9
    min_support: int = 2
    kept_chars: int = 2
    all_texts: bool = True


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return `doc_id`, the personal data `spans` and the `sanitised` text for each row.

    Each span has `kind`, `start`, `end` (code point offsets, end exclusive) and `replacement`.
    Spans are sorted by start, then by detector order. They cover every detected entity and every
    risky term outside an entity. If `policy.all_texts` is False, texts without entities have none.

    Null text has no spans and stays null, empty text stays empty, and long text is not truncated.
    Each input row counts as a document and produces one output row, even with a null or duplicate
    id. Other columns are ignored. Empty input returns an empty result.
    """
    annotated_df, spans = _with_spans(docs.select("doc_id", "text"), policy)
    return annotated_df.select(
        "doc_id", spans.alias("spans"), _replace_spans(spans).alias("sanitised")
    )


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Redact `text` as in `find_personal_data`, preserving all rows and other columns."""
    annotated_df, spans = _with_spans(docs, policy)
    temp_columns = annotated_df.columns[len(docs.columns) :]
    return annotated_df.withColumn("text", _replace_spans(spans)).drop(*temp_columns)


def find_risky_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each risky `term` or generalised form with its maximum `disclosure`."""
    return _compute_risky_terms(docs, _get_docs_with_entities(docs, policy), policy)


def _with_spans(docs: DataFrame, policy: RedactionPolicy) -> tuple[DataFrame, Column]:
    entity_docs = _get_docs_with_entities(docs, policy)
    risky_terms = materialized(_compute_risky_terms(docs, entity_docs, policy))
    key_col, terms_col, spans_col = (
        unique_column_name(docs, name) for name in ("text_key", "risky", "spans")
    )
    text, target_docs = text_or_empty(), entity_docs
    if policy.all_texts:
        target_docs = docs.select(
            _hash_key(text).alias("text_key"),
            _extract_terms(text, policy).alias("terms"),
        )
    doc_terms = target_docs.select("text_key", F.explode("terms").alias("term"))
    risky_terms_by_text = (
        join_skewed(doc_terms, risky_terms, "term", "left_semi")
        .groupBy("text_key")
        .agg(F.collect_set("term"))
        .toDF(key_col, terms_col)
    )
    joined = join_skewed(
        docs, materialized(risky_terms_by_text), key_col, "left", by=_hash_key(text)
    )
    return with_column_evaluated_once(
        joined, spans_col, _spans(text, F.col(terms_col), policy)
    ), F.col(spans_col)


def _hash_key(text: Column) -> Column:
    return F.xxhash64(text)


def _get_docs_with_entities(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return the distinct `terms` and `entities` of each document that contains an entity."""
    text = F.col("text")
    entity_hashes = F.transform(
        "found", lambda span: F.xxhash64(span["kind"], F.lower(span["value"]))
    )
    detected_df = with_column_evaluated_once(
        docs.select("text").dropna(), "found", _detect_entities(text, policy)
    )
    entity_docs = detected_df.filter(F.size("found") > 0).select(
        F.monotonically_increasing_id().alias("row"),
        _hash_key(text).alias("text_key"),
        _extract_terms(text, policy).alias("terms"),
        F.array_distinct(entity_hashes).alias("entities"),
    )
    return materialized(entity_docs)


def _count_cooccurrences(entity_docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Compute `n_entity` and `n_both` for each entity-term pair that meets `min_support`."""
    entity_docs = entity_docs.withColumn("wording", F.xxhash64("terms"))
    support = F.count_distinct("wording").alias("n_ways")
    has_min_support = F.col("n_ways") >= policy.min_support
    mentions = entity_docs.select(
        "row", "wording", F.explode("entities").alias("entity")
    )

    # Entities that occur in exactly the same documents (e.g. an address list) have identical
    # co-occurrence counts for every term, so keep one representative per group.
    entities = materialized(
        mentions.groupBy("entity")
        .agg(
            F.count("*").alias("n_entity"),
            support,
            F.bit_xor(F.xxhash64("row")).alias("rows_key"),
        )
        .filter(has_min_support)
        .groupBy("rows_key", "n_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("rows_key")
    )
    entities_by_row = (
        join_skewed(mentions, entities, "entity")
        .groupBy("row")
        .agg(F.collect_list(F.struct("entity", "n_entity")).alias("held"))
    )
    return materialized(
        join_skewed(entity_docs, materialized(entities_by_row), "row")
        .select("wording", "terms", F.inline("held"))
        .withColumn("term", F.explode("terms"))
        .groupBy("entity", "n_entity", "term")
        .agg(F.count("*").alias("n_both"), support)
        .filter(has_min_support)
    )


def _compute_risky_terms(
    docs: DataFrame, entity_docs: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    cooccurrences = _count_cooccurrences(entity_docs, policy)

    # Document frequencies cover the whole corpus; filter to candidate terms before the shuffle.
    candidate_terms = materialized(cooccurrences.select("term").distinct())
    terms = docs.select(
        F.explode(_extract_terms(text_or_empty(), policy)).alias("term")
    )
    matched_terms = join_skewed(terms, candidate_terms, "term", "left_semi")
    doc_frequencies = matched_terms.groupBy("term").agg(F.count("*").alias("n_term"))

    # Add one so that an entity present in every document has non-zero information content.
    information_content = F.log((docs.count() + 1) / F.col("n_entity"))
    mutual_information = information_content + F.log(F.col("n_both") / F.col("n_term"))
    return (
        join_skewed(cooccurrences, materialized(doc_frequencies), "term")
        .groupBy("term")
        .agg(F.max(mutual_information / information_content).alias("disclosure"))
        .filter(F.col("disclosure") > policy.max_disclosure)
    )


def _generalise_term(term: Column, policy: RedactionPolicy) -> Column:
    return F.concat(F.substring(term, 1, policy.kept_chars), F.lit("*"))


def _extract_terms(text: Column, policy: RedactionPolicy) -> Column:
    """Return the distinct terms of a text and their generalised forms."""
    return let(
        F.array_distinct(
            F.transform(find_matches(text, _TERM_PATTERN), lambda term: F.lower(term))
        ),
        lambda terms: F.array_union(
            terms, F.transform(terms, lambda t: _generalise_term(t, policy))
        ),
    )


def _to_ranked_spans(
    matches: Column, rank: int, kind: str, replace: Callable[[Column], Column]
) -> Column:
    """Convert `find_match_spans` results to structs that sort by start, then by `rank`."""
    return F.transform(
        matches,
        lambda span: F.struct(
            span["start"].alias("start"),
            F.lit(rank).alias("rank"),
            span["end"].alias("end"),
            F.lit(kind).alias("kind"),
            span["value"].alias("value"),
            replace(span["value"]).alias("replacement"),
        ),
    )


def _mask(kind: str) -> Column:
    return F.lit(f"[{kind.upper()}]")


def _detect_entities(text: Column, policy: RedactionPolicy) -> Column:
    def run_detector(rank: int, detector: Detector) -> Column:
        return _to_ranked_spans(
            detector.find(text), rank, detector.kind, lambda _: _mask(detector.kind)
        )

    return F.concat(*(run_detector(*entry) for entry in enumerate(policy.detectors)))


def _spans(text: Column, risky_terms: Column, policy: RedactionPolicy) -> Column:
    def redact_term(term: Column) -> Column:
        is_prefix_safe = ~F.array_contains(
            risky_terms, _generalise_term(F.lower(term), policy)
        )
        is_truncated = F.length(term) > policy.kept_chars
        generalised = F.when(
            is_prefix_safe & is_truncated, _generalise_term(term, policy)
        )
        return generalised.otherwise(_mask(TERM_KIND))

    def to_output_span(span: Column, max_prev_end: Column) -> Column:
        fields = (
            span[name].alias(name) for name in ("kind", "start", "end", "replacement")
        )
        return F.when(
            (span["kind"] != TERM_KIND) | (span["start"] >= max_prev_end),
            F.struct(*fields),
        )

    terms = F.filter(
        find_match_spans(text, _TERM_PATTERN),
        lambda s: F.array_contains(risky_terms, F.lower(s["value"])),
    )
    terms = F.when(risky_terms.isNotNull(), terms).otherwise(F.array())
    terms = _to_ranked_spans(terms, len(policy.detectors), TERM_KIND, redact_term)
    return let(
        F.sort_array(F.concat(_detect_entities(text, policy), terms)),
        lambda s: F.array_compact(
            F.zip_with(s, prefix_scan(s["end"], F.greatest), to_output_span)
        ),
    )


def _replace_spans(spans: Column) -> Column:
    """Apply span replacements to the text, skipping spans fully covered by earlier ones."""
    text = F.col("text")

    def rebuild_text(chunks: Column) -> Column:
        # The prefix scan has one more element than `spans`; the last one yields the trailing text.
        def build_segment(span: Column, max_prev_end: Column) -> Column:
            gap = substring_from_chunks(
                chunks, max_prev_end, F.coalesce(span["start"], F.length(text))
            )
            return F.concat_ws(
                "", gap, F.when(span["end"] > max_prev_end, span["replacement"])
            )

        return F.array_join(
            F.zip_with(spans, prefix_scan(spans["end"], F.greatest), build_segment), ""
        )

    return F.when(F.size(spans) > 0, let(chunk_text(text), rebuild_text)).otherwise(
        text
    )
