"""Term frequency counting and vocabulary selection over a corpus.

Spark's `CountVectorizer` breaks ties by partition order and needs a second pass for the inverse
document frequencies. This module computes both vocabulary and IDF with one pass and one
pre-aggregated shuffle, for any number of term columns, and the result is independent of
partitioning. Trigram columns annotated by `with_bigram_metadata` take a second pass in exchange for
a much smaller shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodwire.concurrency import wide_shuffles
from moodwire.frames import map_lookup, explode_variants
from moodwire.functions.stemming import stem_tokens
from moodwire.functions.vectors import MAX_VOCABULARY_SIZE
from moodwire.workspace import materialized

DEFAULT_VOCABULARY_SIZE = 20_000
DEFAULT_MIN_POSTS = 3

# Target shuffle bytes per aggregation task. Its hash table takes several times as much memory.
_TASK_COUNT_BYTES = 16 * 1024**2
# Number of most frequent bigrams to broadcast per trigram vocabulary entry.
# Affects only performance: a higher value prunes less, and too low a value forces a recount.
_BIGRAMS_PER_ENTRY = 10
# Metadata key on a trigram column that names the bigram column built from the same words.
_BIGRAM_COLUMN = "bigram_column"
# Suffix for blocks and count columns that exclude the held-out posts.
_SEEN = "_seen"


def rank_terms(
    posts: DataFrame,
    sizes: Mapping[str, int],
    min_posts: int = DEFAULT_MIN_POSTS,
    target: str | None = None,
    held_out: Column | None = None,
) -> DataFrame:
    """Build a vocabulary for each term column in `sizes`, limited to the given size.

    Keeps the most frequent terms that appear in at least `min_posts` posts, breaking ties by code
    point. Each row has `block` (the source column), `term`, a zero-based `term_index`,
    `n_occurrences`, `n_posts`, `n_corpus` (total posts) and `idf`. If `target` names a 0/1 column,
    the counts for class 1 are added as `n_occurrences_1`, `n_posts_1` and `n_corpus_1`.

    If the `held_out` condition is given, the same pass produces a second block per column,
    `<column>_seen`, built only from posts where the condition is false. Its rows have `only_seen`
    set, and filtering on that flag skips ranking the other blocks.
    """
    if not all(0 < size <= MAX_VOCABULARY_SIZE for size in sizes.values()):
        raise ValueError(
            f"Vocabulary sizes must be from 1 to {MAX_VOCABULARY_SIZE:,}: {sizes}"
        )
    count = partial(
        _materialize_term_counts,
        posts,
        min_posts=min_posts,
        target=target,
        held_out=held_out,
    )
    idf = F.ln((F.col("n_corpus") + 1) / (F.col("n_posts") + 1))
    if held_out is not None:
        return _rank_with_and_without_holdout(
            count(list(sizes)), sizes, min_posts
        ).withColumn("idf", idf)
    bigram_cols = {
        field.name: field.metadata.get(_BIGRAM_COLUMN) for field in posts.schema
    }
    trigram_blocks = [block for block in sizes if bigram_cols.get(block) in sizes]
    first_pass_sizes = {
        block: size for block, size in sizes.items() if block not in trigram_blocks
    }
    counts = count(list(first_pass_sizes))
    ranked = [
        _build_vocabularies(
            counts, first_pass_sizes, _frequency_cutoffs(counts, first_pass_sizes)
        )
    ]
    ranked += [
        _rank_trigrams(count, block, sizes[block], counts, bigram_cols[block])
        for block in trigram_blocks
    ]
    return reduce(DataFrame.union, ranked).withColumn("idf", idf)


def with_bigram_metadata(posts: DataFrame, trigrams: str, bigrams: str) -> DataFrame:
    """Record the bigram column in the trigram column's metadata so `rank_terms` can prune trigrams.

    The columns must hold all trigrams and all bigrams of the same words. Words must be joined by a
    single space and contain no spaces. Ranking both columns then scans the posts more than once, so
    materialize them first if they are expensive to compute.
    """
    return posts.withMetadata(trigrams, {_BIGRAM_COLUMN: bigrams})


def token_stems(posts: DataFrame) -> DataFrame:
    """Stem each distinct token once and return `token`, `stem` and `n_occurrences`."""
    # A plain explode would add a filter for empty arrays, which tokenizes every post a second time.
    tokens = posts.select(F.explode_outer("tokens").alias("token"))
    counts = tokens.dropna().groupBy("token").agg(F.count("*").alias("n_occurrences"))
    return counts.select(
        "token", stem_tokens(F.array("token"))[0].alias("stem"), "n_occurrences"
    )


def chi_squared_score() -> Column:
    """Return the term-class chi-squared for `rank_terms` output with a target; 0 if undefined."""
    n_corpus = F.col("n_corpus").cast("double")
    n_class = F.col("n_corpus_1").cast("double")
    doc_freq = F.col("n_posts")
    class_doc_freq = F.col("n_posts_1")
    denominator = n_class * (n_corpus - n_class) * doc_freq * (n_corpus - doc_freq)
    deviation = n_corpus * class_doc_freq - n_class * doc_freq
    return F.coalesce(
        F.try_divide(n_corpus * deviation * deviation, denominator), F.lit(0.0)
    )


def _is_total_row() -> Column:
    """True for each block's total row, which has a null term and counts all posts."""
    return F.col("term").isNull()


def _rank_with_and_without_holdout(
    counts: DataFrame, sizes: Mapping[str, int], min_posts: int
) -> DataFrame:
    """Build vocabularies with and without the held-out posts, from counts with columns for both."""
    count_cols = [
        name.removesuffix(_SEEN) for name in counts.columns if name.endswith(_SEEN)
    ]
    variants = (
        {
            "block": F.concat("block", F.lit(suffix)),
            **{name: F.col(name + suffix) for name in count_cols},
        }
        for suffix in ("", _SEEN)
    )
    counts = counts.select("term", explode_variants(variants))
    counts = counts.filter(_is_total_row() | (F.col("n_posts") >= min_posts))
    seen_sizes = {block + _SEEN: size for block, size in sizes.items()}
    cutoffs = _frequency_cutoffs(counts, {**sizes, **seen_sizes})
    full_vocab = _build_vocabularies(counts, sizes, cutoffs).withColumn(
        "only_seen", F.lit(False)
    )
    seen_vocab = _build_vocabularies(counts, seen_sizes, cutoffs).withColumn(
        "only_seen", F.lit(True)
    )
    return full_vocab.union(seen_vocab)


def _rank_trigrams(
    count: Callable[..., DataFrame],
    block: str,
    size: int,
    first_pass_counts: DataFrame,
    bigram_block: str,
) -> DataFrame:
    """Build a trigram vocabulary, pruning candidates with the bigrams in `first_pass_counts`.

    A trigram's term and document frequencies cannot exceed those of either of its bigrams, so only
    trigrams made of two frequent bigrams are counted. The result is exact if the last selected
    trigram is more frequent than every pruned bigram. Otherwise, fall back to counting all trigrams.
    """
    bigrams = first_pass_counts.filter(F.col("block") == bigram_block)
    n_frequent = min(_BIGRAMS_PER_ENTRY * size, MAX_VOCABULARY_SIZE)
    max_pruned_freq = _frequency_cutoffs(bigrams, {bigram_block: n_frequent + 1})[
        bigram_block
    ]
    frequent_bigrams = bigrams.filter(
        _is_total_row() | (F.col("n_occurrences") > max_pruned_freq)
    )
    counts = count([block], bigrams=frequent_bigrams)
    cutoffs = _frequency_cutoffs(counts, {block: size})
    if max_pruned_freq and cutoffs[block] <= max_pruned_freq:
        counts = count([block])
        cutoffs = _frequency_cutoffs(counts, {block: size})
    return _build_vocabularies(counts, {block: size}, cutoffs)


def _frequency_cutoffs(counts: DataFrame, sizes: Mapping[str, int]) -> dict[str, int]:
    """Return each block's term frequency at rank `sizes[block]`, or 0 if it has fewer terms.

    Uses a frequency histogram, which stays small: a corpus of n occurrences has fewer than sqrt(2n)
    distinct frequencies.
    """
    histogram = (
        counts.filter(~_is_total_row()).groupBy("block", "n_occurrences").count()
    )
    window = Window.partitionBy("block").orderBy(F.desc("n_occurrences"))
    ranked = histogram.withColumn("n_so_far", F.sum("count").over(window))
    tail = ranked.filter(F.col("n_so_far") >= map_lookup(F.col("block"), sizes))
    return dict.fromkeys(sizes, 0) | dict(
        tail.groupBy("block").max("n_occurrences").collect()
    )


def _build_vocabularies(
    counts: DataFrame, sizes: Mapping[str, int], cutoffs: Mapping[str, int]
) -> DataFrame:
    """Rank each block's terms, filtering by cutoff first because ranking runs in a single task."""
    cutoff = map_lookup(F.col("block"), cutoffs)
    counts = counts.filter(_is_total_row() | (F.col("n_occurrences") >= cutoff))
    blocks = (
        _rank_top_terms(counts.filter(F.col("block") == name), sizes[name])
        for name in sizes
    )
    return reduce(DataFrame.union, blocks)


def _rank_top_terms(counts: DataFrame, size: int) -> DataFrame:
    """Assign `term_index` to the top terms of one block.

    The total row sorts first so its corpus counts can be copied to every term, and is then dropped.
    """
    sort_order = _is_total_row().desc(), F.desc("n_occurrences"), F.asc("term")
    window = Window.partitionBy("block").orderBy(*sort_order)
    totals = {
        name.replace("n_posts", "n_corpus"): F.first(name).over(window)
        for name in counts.columns
        if name.startswith("n_posts")
    }
    top_terms = counts.orderBy(*sort_order).limit(size + 1)
    ranked = top_terms.withColumns(
        {"term_index": F.row_number().over(window) - 2, **totals}
    )
    return ranked.filter(~_is_total_row())


def _materialize_term_counts(
    posts: DataFrame,
    blocks: Sequence[str],
    min_posts: int,
    target: str | None,
    held_out: Column | None,
    bigrams: DataFrame | None = None,
) -> DataFrame:
    """Materialize block totals and counts of terms in at least `min_posts` posts, in one pass."""
    counts = _count_terms(posts, blocks, target, held_out, bigrams)
    # Most n-grams occur once, so the reduce stage needs as many tasks as the map stage.
    n_tasks = posts.select().rdd.getNumPartitions()
    with wide_shuffles(posts.sparkSession, n_tasks, _TASK_COUNT_BYTES):
        return materialized(
            counts.filter(_is_total_row() | (F.col("n_posts") >= min_posts))
        )


def _count_terms(
    posts: DataFrame,
    blocks: Sequence[str],
    target: str | None,
    held_out: Column | None,
    bigrams: DataFrame | None,
) -> DataFrame:
    """Return term and document frequencies by block and term, plus a total row per block.

    If `bigrams` is given, only trigrams made of those bigrams are counted.
    """
    in_class = (F.col(target) == 1) if target else F.lit(False)
    is_seen = F.lit(True) if held_out is None else ~held_out
    flags = in_class.alias("in_class"), is_seen.alias("is_seen")
    distinct = {
        block: F.array_distinct(block).alias(f"distinct_{block}") for block in blocks
    }
    term_lists = posts.select(*flags, *blocks, *distinct.values())
    variants = [
        variant
        for i, block in enumerate(blocks)
        for variant in _term_lists_to_count(i, block)
    ]
    term_lists = term_lists.select("in_class", "is_seen", explode_variants(variants))
    terms = term_lists.withColumn("term", F.explode("terms"))
    if bigrams is not None:
        terms = _filter_trigrams_by_bigrams(terms, bigrams)
    measures = {"n_occurrences": F.col("is_occurrence"), "n_posts": F.col("is_post")}
    if target:
        measures |= {
            f"{name}_1": flag & F.col("in_class") for name, flag in measures.items()
        }
    if held_out is not None:
        measures |= {
            name + _SEEN: flag & F.col("is_seen") for name, flag in measures.items()
        }
    counts = terms.groupBy("block", "term").agg(
        *(F.count_if(flag).alias(name) for name, flag in measures.items())
    )
    return counts.withColumn("block", F.lit(list(blocks))[F.col("block")])


def _filter_trigrams_by_bigrams(trigrams: DataFrame, bigrams: DataFrame) -> DataFrame:
    """Keep the trigrams whose leading and trailing bigrams are both in `bigrams`.

    Hashing keeps the broadcast small regardless of word length, and a collision only causes an
    extra trigram to be counted. Null also has a hash, so the trigram total row matches the bigram
    total row and is retained.
    """
    bigram_hashes = F.broadcast(bigrams.select(F.xxhash64("term").alias("bigram")))
    for n_words in (2, -2):
        join_key = F.xxhash64(F.substring_index("term", " ", n_words))
        trigrams = trigrams.join(
            bigram_hashes, join_key == F.col("bigram"), "left_semi"
        )
    return trigrams


def _term_lists_to_count(number: int, block: str) -> list[dict[str, Column]]:
    """Return a post's arrays for counting document frequency, term frequency and the block total.

    If the post has no duplicate terms, a single array is used for both frequencies.
    """
    terms = F.col(block)
    distinct = F.col(f"distinct_{block}")
    has_duplicates = F.size(distinct) < F.size(terms)
    true_lit, false_lit = F.lit(True), F.lit(False)
    term_lists = [
        (distinct, ~has_duplicates, true_lit),
        (F.when(has_duplicates, terms), true_lit, false_lit),
        (F.array(F.lit(None).cast("string")), false_lit, true_lit),
    ]
    return [
        {
            "block": F.lit(number),
            "terms": items,
            "is_occurrence": is_occurrence,
            "is_post": is_post,
        }
        for items, is_occurrence, is_post in term_lists
    ]
