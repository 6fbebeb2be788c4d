"""Feature pipelines that convert a post's text to a feature vector.

Each term column has the same meaning in every pipeline, so models that are trained together can
share their text preprocessing steps:

    tokens                  the tokenized text
    terms                   tokens with stop words removed, then stemmed
    stems                   all tokens, stemmed
    unigrams                stems with stop words removed; 'thi', the stem of 'this', is kept
    bigrams, trigrams       n-grams of stems
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import NGram
from pyspark.sql import DataFrame

from moodwire.models.stages import PorterStemmer, PostTokenizer, StopWordFilter
from moodwire.models.vectorizer import TermVectorizer
from moodwire.operators.vocabulary import DEFAULT_VOCABULARY_SIZE

_NGRAM_COLUMNS = {2: "bigrams", 3: "trigrams"}


@dataclass(frozen=True, eq=False)
class FeaturePipeline:
    """The steps that derive term columns from `text`, and the vectorizer to fit on them."""

    text_steps: Sequence[Transformer]
    vectorizer: TermVectorizer

    @property
    def sizes(self) -> dict[str, int]:
        """The vocabulary size of each term column."""
        return dict(
            zip(self.vectorizer.getInputCols(), self.vectorizer.getOrDefault("sizes"))
        )

    def with_terms(self, posts: DataFrame) -> DataFrame:
        return apply_steps(self.text_steps, posts)

    def pipeline(self) -> Pipeline:
        """Return all steps as a plain Spark ML pipeline that can precede any estimator."""
        return Pipeline(stages=[*self.text_steps, self.vectorizer])


def apply_steps(steps: Sequence[Transformer], posts: DataFrame) -> DataFrame:
    return PipelineModel(list(steps)).transform(posts)


def merge_steps(*sequences: Sequence[Transformer]) -> list[Transformer]:
    """Concatenate sequences of steps in order, deduplicating by output column."""
    return list(
        {step.getOutputCol(): step for steps in sequences for step in steps}.values()
    )


def term_steps(stop_words: Sequence[str]) -> list[Transformer]:
    """Build the steps that derive `tokens`, `content_tokens` and `terms` from `text`."""
    return [
        PostTokenizer(),
        StopWordFilter(
            inputCol="tokens", outputCol="content_tokens", stopWords=list(stop_words)
        ),
        PorterStemmer(inputCol="content_tokens", outputCol="terms"),
    ]


def stem_steps(*ngram_lengths: int) -> list[Transformer]:
    """Build the steps that derive `stems` and their n-grams of the given lengths from `text`."""
    ngrams = [
        NGram(n=n, inputCol="stems", outputCol=ngram_column(n)) for n in ngram_lengths
    ]
    return [
        PostTokenizer(),
        PorterStemmer(inputCol="tokens", outputCol="stems"),
        *ngrams,
    ]


def ngram_column(length: int) -> str:
    return _NGRAM_COLUMNS.get(length, f"ngrams_{length}")


def unigram_features(
    stop_words: Sequence[str], size: int = DEFAULT_VOCABULARY_SIZE
) -> FeaturePipeline:
    """Build a TF-IDF pipeline over single terms."""
    return FeaturePipeline(
        term_steps(stop_words), TermVectorizer(inputCols=["terms"], sizes=[size])
    )


def ngram_features(length: int, size: int = DEFAULT_VOCABULARY_SIZE) -> FeaturePipeline:
    """Build a TF-IDF pipeline over stem n-grams, keeping stop words for phrases like 'not good'."""
    vectorizer = TermVectorizer(inputCols=[ngram_column(length)], sizes=[size])
    return FeaturePipeline(stem_steps(length), vectorizer)


def combined_features(
    stop_words: Sequence[str],
    n_unigrams: int = 15_000,
    n_ngrams: int = 5_000,
    length: int = 3,
) -> FeaturePipeline:
    """Build a TF-IDF pipeline that concatenates unigrams and n-grams of `length` stems."""
    columns = ["unigrams", ngram_column(length)]
    vectorizer = TermVectorizer(inputCols=columns, sizes=[n_unigrams, n_ngrams])
    return FeaturePipeline([*stem_steps(length), _unigram_step(stop_words)], vectorizer)


def latent_input_features(
    stop_words: Sequence[str], n_unigrams: int = 10_000, n_stems: int = 5_000
) -> FeaturePipeline:
    """Build the input pipeline for latent semantic analysis: TF-IDF of unigrams, then all stems."""
    vectorizer = TermVectorizer(
        inputCols=["unigrams", "stems"], sizes=[n_unigrams, n_stems]
    )
    return FeaturePipeline([*stem_steps(), _unigram_step(stop_words)], vectorizer)


def perceptron_features(
    stop_words: Sequence[str], size: int = DEFAULT_VOCABULARY_SIZE
) -> FeaturePipeline:
    """Build a pipeline that concatenates binary presence features for terms and bigrams."""
    columns = ["terms", "bigrams"]
    vectorizer = TermVectorizer(
        inputCols=columns, sizes=[size, size], weighting="presence"
    )
    return FeaturePipeline(
        merge_steps(term_steps(stop_words), stem_steps(2)), vectorizer
    )


def _unigram_step(stop_words: Sequence[str]) -> Transformer:
    return StopWordFilter(
        inputCol="stems", outputCol="unigrams", stopWords=list(stop_words)
    )
