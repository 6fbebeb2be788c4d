"""Queries that expose each stage of text preprocessing and feature extraction."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.frames import map_lookup
from moodwire.models import features
from moodwire.models.features import (
    FeaturePipeline,
    apply_steps,
    stem_steps,
    term_steps,
)
from moodwire.models.latent import COORDINATES, LatentSpace
from moodwire.models.passes import repartition_by_text_size
from moodwire.models.stages import PostTokenizer
from moodwire.models.vectorizer import TermVectorizerModel
from moodwire.operators.vocabulary import (
    DEFAULT_VOCABULARY_SIZE,
    with_bigram_metadata,
    rank_terms,
    token_stems,
)
from moodwire.plans.inputs import stop_list
from moodwire.sources.tables import read_text_table
from moodwire.workspace import stored_by_task

_VOCABULARY_COLUMNS = ["term_index", "n_occurrences", "n_posts", "idf"]


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each post into lowercase tokens, preserving URLs, handles, hashtags and emoticons."""
    return (
        PostTokenizer()
        .transform(_read_train_posts(spark, data_dir))
        .select("line_id", "tokens")
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each post's tokens against the merged stop lists and count those removed."""
    posts = apply_steps(
        term_steps(stop_list(spark, data_dir)), _read_train_posts(spark, data_dir)
    )
    n_removed = (F.size("tokens") - F.size("content_tokens")).alias("n_removed")
    return posts.select("line_id", F.col("content_tokens").alias("tokens"), n_removed)


def stem_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct corpus token with its Porter stem and occurrence count."""
    return token_stems(tokenize_posts(spark, data_dir))


def clean_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's classifier input terms: stemmed tokens with stop words removed."""
    posts = apply_steps(
        term_steps(stop_list(spark, data_dir)), _read_train_posts(spark, data_dir)
    )
    return posts.select("line_id", "terms")


def post_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's stemmed bigrams and trigrams, without removing stop words."""
    posts = apply_steps(stem_steps(2, 3), _read_train_posts(spark, data_dir))
    return posts.select("line_id", "bigrams", "trigrams")


def unigram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20,000 most frequent terms with their inverse document frequencies."""
    posts = apply_steps(
        term_steps(stop_list(spark, data_dir)),
        _read_bounded_train_posts(spark, data_dir),
    )
    vocabulary = rank_terms(posts, {"terms": DEFAULT_VOCABULARY_SIZE})
    return vocabulary.select("term", *_VOCABULARY_COLUMNS)


def ngram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20,000 bigrams and 20,000 trigrams by frequency, stemming the corpus once."""
    vocab_sizes = dict.fromkeys(["bigrams", "trigrams"], DEFAULT_VOCABULARY_SIZE)
    ngram_length = map_lookup(F.col("block"), {"bigrams": 2, "trigrams": 3}).alias("n")
    *stemming_steps, bigram_step, trigram_step = stem_steps(2, 3)
    posts = apply_steps(stemming_steps, _read_bounded_train_posts(spark, data_dir))
    with stored_by_task(posts.select("stems")) as stems:
        ngrams = apply_steps([bigram_step, trigram_step], stems)
        vocabularies = rank_terms(
            with_bigram_metadata(ngrams, "trigrams", "bigrams"), vocab_sizes
        )
    return vocabularies.select(
        ngram_length, F.col("term").alias("ngram"), *_VOCABULARY_COLUMNS
    )


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's sparse bag-of-words counts over the fitted vocabulary."""
    vectorizer, posts = _fit(spark, data_dir, features.unigram_features)
    return vectorizer.bags(posts, "line_id", "indices", "counts", "n_unknown").drop(
        "block"
    )


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length-normalised TF-IDF weight of each vocabulary term in each post."""
    vectorizer, posts = _fit(spark, data_dir, features.unigram_features)
    return vectorizer.cells(posts, "line_id").select("line_id", "term", "tf", "tfidf")


def apply_fitted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF vectors for the test posts using the training vocabulary and weights."""
    vectorizer, posts = _fit(
        spark, data_dir, features.unigram_features, apply_to="test_posts"
    )
    return vectorizer.bags(posts, "line_id", "indices", "weights", "n_unknown").drop(
        "block"
    )


def combined_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entry of the concatenated sparse unigram and trigram TF-IDF vectors."""
    vectorizer, posts = _fit(spark, data_dir, features.combined_features)
    block = map_lookup(F.col("block"), {"unigrams": "unigram", "trigrams": "trigram"})
    return vectorizer.cells(posts, "line_id").select(
        "line_id",
        "feature_index",
        block.alias("block"),
        "term",
        F.col("tfidf").alias("weight"),
    )


def lsa_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance of the top 250 principal components of the TF-IDF vectors."""
    vectorizer, posts = _fit(spark, data_dir, features.latent_input_features)
    return LatentSpace().components(vectorizer.transform(posts)).to_frame(spark)


def lsa_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's standardised projection onto the top 250 principal components."""
    vectorizer, posts = _fit(spark, data_dir, features.latent_input_features)
    vectors = vectorizer.transform(posts)
    projected = LatentSpace().fit(vectors).transform(vectors)
    return projected.select(
        "line_id", F.unwrap_udt(COORDINATES)["values"].alias("features")
    )


def _read_train_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "train_posts")


def _read_bounded_train_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_by_text_size(_read_train_posts(spark, data_dir))


def _fit(
    spark: SparkSession,
    data_dir: str,
    kind: Callable[[list[str]], FeaturePipeline],
    apply_to: str = "train_posts",
) -> tuple[TermVectorizerModel, DataFrame]:
    """Return a vectorizer fitted on all training posts, and the `apply_to` posts with terms."""
    pipeline = kind(stop_list(spark, data_dir))
    vectorizer = pipeline.vectorizer.fit(
        pipeline.with_terms(_read_bounded_train_posts(spark, data_dir))
    )
    return vectorizer, pipeline.with_terms(read_text_table(spark, data_dir, apply_to))
