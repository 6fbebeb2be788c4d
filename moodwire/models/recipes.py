"""Recipes that define the features and training procedure of each sentiment classifier.

A recipe fits a whole hyperparameter grid at once, so shared work (building the vocabulary,
vectorizing, computing latent components) runs once rather than once per candidate.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, NamedTuple

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.vectors import MAX_VOCABULARY_SIZE, vector_size
from moodwire.models.bayes import DEFAULT_SMOOTHING, fit_bayes
from moodwire.models.boosting import fit_ensembles
from moodwire.models.features import FeaturePipeline
from moodwire.models.latent import DEFAULT_COMPONENTS, LatentSpace
from moodwire.models.network import SparsePerceptron
from moodwire.models.passes import cached_for_passes, fit_concurrently
from moodwire.models.regression import fit_regressions
from moodwire.models.stages import SentimentLabeler
from moodwire.models.vectorizer import FEATURES, TermVectorizerModel
from moodwire.operators.labelling import TARGET

# Overrides for a recipe's fields, keyed by field name.
Hyperparameters = Mapping[str, float]

_CLASS_PROBABILITIES = "class_probabilities"
# Spark's classifiers skip output columns whose name is empty.
_CLASSIFIER_COLUMNS = {
    "labelCol": TARGET,
    "probabilityCol": _CLASS_PROBABILITIES,
    "rawPredictionCol": "",
    "predictionCol": "",
}
# Per-task overhead, expressed as the bytes of vectors each estimator can process in that time.
_REGRESSION_OVERHEAD_BYTES = 4 * 1024**2
_PERCEPTRON_OVERHEAD_BYTES = 128 * 1024
_TREE_OVERHEAD_BYTES = 4 * 1024**2
# Tree training stores each feature value as a bin index, which is copied during packing.
_BYTES_PER_BIN = 4


class CandidateStages(NamedTuple):
    """Fitted stages that follow text preprocessing, split into shared and per-candidate stages."""

    shared: Sequence[Transformer]
    own: Sequence[Sequence[Transformer]]


@dataclass(frozen=True)
class Recipe(ABC):
    """Base class for training a classifier. Fields other than `features` are hyperparameters."""

    features: FeaturePipeline

    # Whether `fit` scans the posts more than once, making them worth caching.
    rereads_posts: ClassVar[bool] = True
    # Whether `fit` accepts a `held_out` predicate. If so, a single scan fits every candidate on all
    # posts, followed by every candidate on the posts that are not held out.
    fits_both_ways: ClassVar[bool] = False

    @abstractmethod
    def fit(
        self, posts: DataFrame, param_grid: Sequence[Hyperparameters]
    ) -> CandidateStages:
        """Fit one candidate per grid entry. `posts` must have the target and term columns."""

    def ranking_score(self) -> Column:
        """Return the score column used to compute ROC AUC."""
        return F.col("probability")

    def open_settings(self) -> Mapping[str, Sequence[float]]:
        """Return the hyperparameters to tune by validation, with values ordered cheapest first."""
        return {}

    def _vary(self, param_grid: Sequence[Hyperparameters]) -> list:
        return [replace(self, **overrides) for overrides in param_grid]


@dataclass(frozen=True)
class LogisticRecipe(Recipe):
    """Elastic-net logistic regression. `vocab_size` is split proportionally across vocabularies."""

    reg_param: float = 0.01
    elastic_net: float = 0.5
    max_iterations: int = 150
    tolerance: float = 1e-6
    vocab_size: int = MAX_VOCABULARY_SIZE

    def fit(
        self, posts: DataFrame, param_grid: Sequence[Hyperparameters]
    ) -> CandidateStages:
        vectorizer = self.features.vectorizer.fit(posts)
        variants = self._vary(param_grid)
        limits = self.features.sizes.values()

        # Cap sizes at the fitted vocabulary size, since larger values all produce the same model.
        def get_vocab_sizes(variant: LogisticRecipe) -> tuple[int, ...]:
            requested_sizes = (
                variant.vocab_size * limit // sum(limits) for limit in limits
            )
            return tuple(map(min, requested_sizes, map(len, vectorizer.vocabularies)))

        candidates = [
            (get_vocab_sizes(variant), replace(variant, vocab_size=0))
            for variant in variants
        ]
        all_use_l1 = all(
            variant.reg_param * variant.elastic_net > 0 for variant in variants
        )
        if (
            len(dict(candidates)) > 1
            and all_use_l1
            and vectorizer.getOrDefault(vectorizer.weighting) == "tfidf"
        ):
            return _fit_in_shared_passes(posts, candidates, vectorizer)
        return _fit_by_vectorizer(
            posts, candidates, vectorizer.truncated, _REGRESSION_OVERHEAD_BYTES
        )

    def learner(self, n_features: int) -> Estimator:
        return LogisticRegression(
            regParam=self.reg_param,
            elasticNetParam=self.elastic_net,
            maxIter=self.max_iterations,
            tol=self.tolerance,
            **_CLASSIFIER_COLUMNS,
        )


@dataclass(frozen=True)
class NaiveBayesRecipe(Recipe):
    """Multinomial naive Bayes on term counts from the `terms` column."""

    smoothing: float = DEFAULT_SMOOTHING

    rereads_posts: ClassVar[bool] = False
    fits_both_ways: ClassVar[bool] = True

    def fit(
        self,
        posts: DataFrame,
        param_grid: Sequence[Hyperparameters],
        held_out: Column | None = None,
    ) -> CandidateStages:
        smoothing_values = [variant.smoothing for variant in self._vary(param_grid)]
        scorers = fit_bayes(
            posts, smoothing_values, self.features.sizes["terms"], held_out
        )
        return CandidateStages(
            [], [[s, SentimentLabeler(inputCol=s.getOutputCol())] for s in scorers]
        )

    def ranking_score(self) -> Column:
        """Return log odds, rounded to drop noise; long posts saturate the probability at 0 or 1."""
        return F.round("log_odds", 6)


@dataclass(frozen=True)
class PerceptronRecipe(Recipe):
    """A perceptron with one hidden layer, trained on the `n_inputs` most informative features.

    Chi-squared selection picks two thirds unigrams and one third bigrams. With no regularization,
    more inputs or iterations can overfit, so either is tuned by validation when left as None.
    Each step up doubles the cost, and is accepted only if it improves validation AUC by `min_gain`.
    """

    hidden_units: int = 8
    n_inputs: int | None = None
    max_iterations: int | None = None
    min_gain: float = 0.01
    seed: int = 7

    def open_settings(self) -> Mapping[str, Sequence[float]]:
        search_space = {
            "n_inputs": [384 * 2**n for n in range(9)],
            "max_iterations": [25, 50, 100, 150],
        }
        return {
            name: values
            for name, values in search_space.items()
            if getattr(self, name) is None
        }

    def fit(
        self, posts: DataFrame, param_grid: Sequence[Hyperparameters]
    ) -> CandidateStages:
        candidates = [(variant.n_inputs, variant) for variant in self._vary(param_grid)]
        sizes = {
            n_inputs: [n_inputs - n_inputs // 3, n_inputs // 3]
            for n_inputs, _ in candidates
        }
        vectorizers = dict(
            zip(sizes, self.features.vectorizer.fit_each(posts, [*sizes.values()]))
        )
        return _fit_by_vectorizer(
            posts, candidates, vectorizers.get, _PERCEPTRON_OVERHEAD_BYTES
        )

    def learner(self, n_features: int) -> Estimator:
        network = MultilayerPerceptronClassifier(
            layers=[n_features, self.hidden_units, 2],
            maxIter=self.max_iterations,
            seed=self.seed,
            **_CLASSIFIER_COLUMNS,
        )
        return SparsePerceptron(network)


@dataclass(frozen=True)
class LsaGbtRecipe(Recipe):
    """Gradient-boosted trees on LSA features, with each tree trained on a 50% row subsample."""

    n_components: int = DEFAULT_COMPONENTS
    n_trees: int = 20
    depth: int = 5
    n_bins: int = 32
    learning_rate: float = 0.1
    seed: int = 7

    def fit(
        self, posts: DataFrame, param_grid: Sequence[Hyperparameters]
    ) -> CandidateStages:
        variants = self._vary(param_grid)
        max_components = max(variant.n_components for variant in variants)
        vectorizer = self.features.vectorizer.fit(posts)
        vectors = vectorizer.transform(posts).select(_target_with_metadata(), FEATURES)
        binned_row_bytes = _BYTES_PER_BIN * max_components
        with cached_for_passes(
            vectors, _TREE_OVERHEAD_BYTES, row_bytes=binned_row_bytes
        ) as rows:
            # The leading components do not depend on k, so all candidates share one LSA model.
            lsa_model = LatentSpace(k=max_components).fit(rows).resized(max_components)
            groups: dict[Recipe, list[LsaGbtRecipe]] = {}
            for variant in variants:
                groups.setdefault(
                    replace(variant, n_components=max_components), []
                ).append(variant)
            models = {}
            for base_recipe, group in groups.items():
                component_counts = [variant.n_components for variant in group]
                models.update(
                    zip(
                        group,
                        fit_ensembles(
                            rows, lsa_model, base_recipe.learner(), component_counts
                        ),
                    )
                )
        stages = [
            [m, SentimentLabeler(inputCol=m.getOutputCol())]
            for m in map(models.get, variants)
        ]
        return CandidateStages([vectorizer, lsa_model], stages)

    def learner(self) -> GBTClassifier:
        return GBTClassifier(
            labelCol=TARGET,
            maxIter=self.n_trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            maxBins=self.n_bins,
            subsamplingRate=0.5,
            seed=self.seed,
        )


def _fit_by_vectorizer(
    posts: DataFrame,
    candidates: Sequence[tuple[Hashable, LogisticRecipe | PerceptronRecipe]],
    get_vectorizer: Callable[[Hashable], TermVectorizerModel],
    overhead_bytes: int,
) -> CandidateStages:
    """Fit each distinct (vocabulary size, variant) pair, vectorizing the posts once per size."""
    groups: dict[Hashable, list] = {}
    for size, variant in dict.fromkeys(candidates):
        groups.setdefault(size, []).append(variant)

    def fit_group(size: Hashable) -> dict[Recipe, list[Transformer]]:
        vectorizer = get_vectorizer(size)
        variants = groups[size]
        n_features = vector_size(vectorizer.vocabularies)
        vectors = vectorizer.transform(posts).select(_target_with_metadata(), FEATURES)
        with cached_for_passes(vectors, overhead_bytes) as rows:
            models = fit_concurrently(
                rows, lambda variant: variant.learner(n_features).fit(rows), variants
            )
        labeler = SentimentLabeler(inputCol=_CLASS_PROBABILITIES)
        return {
            variant: [vectorizer, model, labeler]
            for variant, model in zip(variants, models)
        }

    copies_per_group = 1 + max(map(len, groups.values()))
    stages_by_size = dict(
        zip(groups, fit_concurrently(posts, fit_group, list(groups), copies_per_group))
    )
    pipelines = [stages_by_size[size][variant] for size, variant in candidates]
    n_shared = 1 if len(groups) == 1 else 0
    return CandidateStages(
        pipelines[0][:n_shared], [stages[n_shared:] for stages in pipelines]
    )


def _fit_in_shared_passes(
    posts: DataFrame,
    candidates: Sequence[tuple[tuple[int, ...], LogisticRecipe]],
    vectorizer: TermVectorizerModel,
) -> CandidateStages:
    """Fit each distinct (vocabulary sizes, variant) pair without materializing feature vectors."""
    distinct = list(dict.fromkeys(candidates))
    estimators = [(sizes, variant.learner(sum(sizes))) for sizes, variant in distinct]
    models = dict(zip(distinct, fit_regressions(posts, vectorizer, estimators)))
    labeler = SentimentLabeler(inputCol=_CLASS_PROBABILITIES)
    return CandidateStages(
        [], [[vectorizer.truncated(c[0]), models[c], labeler] for c in candidates]
    )


def _target_with_metadata() -> Column:
    """Return the target column with metadata declaring two classes, even if only one is present."""
    binary_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return F.col(TARGET).cast("double").alias(TARGET, metadata=binary_metadata)
