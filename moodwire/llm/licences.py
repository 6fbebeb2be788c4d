"""Detect each file's licence from its own notice or the nearest enclosing folder's licence file.

Notices are matched by cosine similarity between sparse TF-IDF vectors of passages and templates,
computed with a join on terms. A term's weight reflects how well it distinguishes between licences.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.frames import create_small_dataframe
from moodwire.llm.expressions import let, find_matches, text_or_empty
from moodwire.llm.licence_templates import RIGHTS_RESERVED_IDS, template_rows
from moodwire.operators.joins import broadcast_if_small, join_skewed
from moodwire.workspace import materialized

MIN_SIMILARITY = 0.65

_ROUNDING_DIGITS = 9
_LICENCE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:-[^/]*|\.(?:md|txt|rst|lesser))?\z"
)
_TERM_PATTERN = r"\p{L}++|[0-9]++(?:\.[0-9]++)*+"
# A line without letters or digits, such as a bare comment marker, ends a paragraph.
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK_PATTERN = r"\n|(?<=[.!?]) ++(?=\p{Lu})"


def scan_licences(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return `licence`, `similarity` and `declared_in` for each row of `doc_id`, `path` and `text`.

    A file's own notice takes precedence; see `recognise`. Otherwise it inherits from the nearest
    folder with a licence file such as `LICENSE` or `COPYING`. If no licence file there is
    recognised, the licence is null, with no fallback to a higher folder. `declared_in` is the path
    of the declaring file. Within a folder, licence files are ranked by best match, then by path.

    Null or empty texts have no notice, and long texts are searched in full. Files with a null path
    do not inherit a licence. There is one output row per input row, including null or duplicate ids
    and paths. Other columns are ignored, and empty input produces empty output.
    """
    path, text = F.col("path"), text_or_empty()
    is_licence_file = F.coalesce(path.rlike(_LICENCE_FILE_PATTERN), F.lit(False))
    index = _TemplateIndex(files.sparkSession, templates)
    candidates = _extract_candidate_passages(
        text, is_licence_file, index.may_reach(min_similarity)
    )
    listing = materialized(files.select("doc_id", "path", candidates.alias("passages")))
    passages_hash = F.md5(F.to_json("passages"))
    passages = listing.select(
        passages_hash.alias("notices"), F.explode("passages").alias("text")
    )
    passages = materialized(passages.distinct())
    passage_matches = index.recognise(passages, min_similarity)
    declared_licences = (
        join_skewed(passages, passage_matches, "passage", by=F.md5("text"))
        .groupBy("notices")
        .agg(_best_match("licence", "similarity").alias("own"))
    )
    listing = listing.select(
        "doc_id",
        "path",
        passages_hash.alias("notices"),
        _parent_folders(path).alias("folder"),
    )
    listing = join_skewed(listing, materialized(declared_licences), "notices", "left")

    licence_files = listing.filter(is_licence_file).select("folder", "path", "own.*")
    inherited_licences = _resolve_inherited_licences(
        listing.select("folder").distinct(), licence_files
    )
    effective_licence = F.coalesce(F.col("own").withField("path", path), "inherited")
    return join_skewed(listing, inherited_licences, "folder", "left").select(
        "doc_id",
        "path",
        effective_licence["licence"].alias("licence"),
        effective_licence["similarity"].alias("similarity"),
        effective_licence["path"].alias("declared_in"),
    )


def recognise(
    passages: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the best `licence` and its `similarity` per distinct `text`, keyed by MD5 (`passage`).

    `templates` has `licence` and `text`, and defaults to the built-in templates. Matches below
    `min_similarity` are dropped. A licence takes precedence over a rights-reserved notice, and ties
    are broken by licence name.
    """
    return _TemplateIndex(passages.sparkSession, templates).recognise(
        passages, min_similarity
    )


class _TemplateIndex:
    """An inverted index of L2-normalised template vectors, with IDF weights to score passages."""

    def __init__(self, spark: SparkSession, templates: DataFrame | None):
        if templates is None:
            templates = create_small_dataframe(
                spark, template_rows(), "licence STRING, text STRING"
            )
        templates = templates.select("licence", "text").dropna().distinct()
        n_licences = templates.select("licence").distinct().count()
        term_counts = _count_terms(templates.withColumn("template", F.md5("text")))
        doc_freqs = term_counts.groupBy("term").agg(
            F.count_distinct("licence").alias("n_licences")
        )
        self._spread = broadcast_if_small(materialized(doc_freqs))
        self._idf = 1 + F.log(
            (1 + n_licences) / (1 + F.coalesce("n_licences", F.lit(0)))
        )
        self._unknown_idf = 1 + math.log(1 + n_licences)
        self._postings = materialized(
            self._unit_vectors(term_counts, "licence", "template")
        )

    def may_reach(self, min_similarity: float) -> Callable[[Column], Column]:
        """Build a prefilter that rejects a passage only if no template can reach `min_similarity`.

        It uses an upper bound on cosine similarity: each term takes its maximum weight across all
        templates, and the passage norm counts only distinct out-of-vocabulary terms.
        """
        postings_by_term = self._postings.join(self._spread, "term").groupBy("term")
        max_scores = dict(
            postings_by_term.agg(F.max(F.col("weight") * self._idf)).collect()
        )
        if not max_scores:
            return lambda passage: F.lit(False)
        max_score_map = F.map_from_arrays(
            F.lit(list(max_scores)), F.lit(list(max_scores.values()))
        )
        threshold = (min_similarity - 10**-_ROUNDING_DIGITS) * self._unknown_idf

        def meets_threshold(terms: Column, known_terms: Column) -> Column:
            def add_term_score(acc: Column, term: Column) -> Column:
                count = F.size(known_terms) - F.size(F.array_remove(known_terms, term))
                return acc + (1 + F.log(count)) * max_score_map[term]

            dot_product = F.aggregate(
                F.array_distinct(known_terms), F.lit(0.0), add_term_score
            )
            n_unknown = F.size(F.array_except(terms, known_terms))
            return (F.size(known_terms) > 0) & (
                dot_product >= threshold * F.sqrt(n_unknown)
            )

        def is_candidate(terms: Column) -> Column:
            known_terms = F.filter(terms, lambda term: term.isin(*max_scores))
            return let(
                known_terms, lambda known_terms: meets_threshold(terms, known_terms)
            )

        return lambda passage: let(_extract_terms(passage), is_candidate)

    def recognise(self, passages: DataFrame, min_similarity: float) -> DataFrame:
        postings = broadcast_if_small(
            self._postings.withColumnRenamed("weight", "template_weight")
        )
        distinct_passages = passages.select(
            F.md5("text").alias("passage"), "text"
        ).distinct()
        return materialized(
            self._unit_vectors(_count_terms(distinct_passages), "passage")
            .join(postings, "term")
            .groupBy("passage", "licence", "template")
            .agg(
                F.round(
                    F.expr("sum(weight * template_weight)"), _ROUNDING_DIGITS
                ).alias("similarity")
            )
            .filter(F.col("similarity") >= min_similarity)
            .groupBy("passage")
            .agg(_best_match("licence", "similarity").alias("best"))
            .select("passage", "best.*")
        )

    def _unit_vectors(self, term_counts: DataFrame, *keys: str) -> DataFrame:
        weight = ((1 + F.log("count")) * self._idf).alias("weight")
        term_weights = materialized(
            term_counts.join(self._spread, "term", "left").select(*keys, "term", weight)
        )
        norms = term_weights.groupBy(*keys).agg(
            F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
        )
        normalised_weight = (F.col("weight") / F.col("norm")).alias("weight")
        return term_weights.join(norms, [*keys]).select(
            *keys, "term", normalised_weight
        )


def _extract_candidate_passages(
    text: Column, is_licence_file: Column, prefilter: Callable[[Column], Column]
) -> Column:
    """Return paragraphs and sentences that pass `prefilter`, plus a licence file's full text."""
    passages = F.array_union(
        F.split(text, _PARAGRAPH_BREAK_PATTERN), F.split(text, _SENTENCE_BREAK_PATTERN)
    )
    full_text = F.when(is_licence_file, F.array(text))
    return F.array_union(
        F.filter(passages, prefilter), F.coalesce(full_text, F.array())
    )


def _extract_terms(text: Column) -> Column:
    return find_matches(F.lower(text), _TERM_PATTERN)


def _count_terms(texts: DataFrame) -> DataFrame:
    keys = texts.drop("text").columns
    terms = texts.select(*keys, F.explode(_extract_terms(F.col("text"))).alias("term"))
    return terms.groupBy(*keys, "term").count()


def _best_match(*fields: str) -> Column:
    licence = F.col("licence")
    sort_key = F.struct(
        licence.isNull(),
        licence.isin(*RIGHTS_RESERVED_IDS),
        -F.col("similarity"),
        *fields,
    )
    return F.min_by(F.struct(*fields), sort_key)


def _parent_folders(path: Column) -> Column:
    """Return the names of a file's parent folders, outermost first."""
    segments = F.split(path, "/")
    return F.filter(
        F.slice(segments, 1, F.size(segments) - 1),
        lambda segment: ~segment.isin("", "."),
    )


def _resolve_inherited_licences(
    folders: DataFrame, licence_files: DataFrame
) -> DataFrame:
    """Return the nearest licence file as `inherited` for each folder with one in or above it."""
    declarations = licence_files.groupBy(F.col("folder").alias("ancestor")).agg(
        _best_match("licence", "similarity", "path").alias("declaration")
    )
    ancestors = (
        folders.dropna()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("folder"))))
        .withColumn("ancestor", F.slice("folder", 1, "depth"))
    )
    return materialized(
        join_skewed(ancestors, materialized(declarations), "ancestor")
        .groupBy("folder")
        .agg(F.max_by("declaration", "depth").alias("inherited"))
    )
