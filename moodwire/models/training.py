"""Training, hyperparameter tuning and comparison of recipes.

All functions take training rows: posts with `line_id`, `text` and the binary target. The text is
tokenized once and cached, regardless of how many models are fitted to it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.frames import create_small_dataframe
from moodwire.functions.hashing import fast_bucket, is_held_out
from moodwire.models.features import apply_steps, merge_steps
from moodwire.models.passes import fit_concurrently, repartition_by_text_size
from moodwire.models.recipes import CandidateStages, Recipe, Hyperparameters
from moodwire.operators.labelling import TARGET
from moodwire.operators.roc import BinaryTask, auc_by_group
from moodwire.workspace import cached, scratch_space

logger = logging.getLogger(__name__)

# Flags the 10% validation split used to tune a recipe's unset hyperparameters.
_IS_VALIDATION = "for_choice"


class Grid(NamedTuple):
    """A hyperparameter grid and its validation percentage. Ties go to the earlier setting."""

    settings: Sequence[Hyperparameters]
    held_out_percent: int


PENALTY_GRID = Grid(
    [
        {"reg_param": r, "elastic_net": e}
        for r in (0.1, 0.01, 0.001)
        for e in (0.0, 0.5, 1.0)
    ],
    5,
)
VOCABULARY_GRID = Grid(
    [{"vocab_size": n} for n in (1_000, 5_000, 10_000, 15_000, 20_000)], 5
)
VOCABULARY_AND_PENALTY_GRID = Grid(
    [
        {**size, "reg_param": r}
        for size in VOCABULARY_GRID.settings
        for r in (0.1, 0.01, 0.001)
    ],
    5,
)
SMOOTHING_GRID = Grid([{"smoothing": s} for s in (0.0, 0.5, 1.0, 10.0, 100.0)], 10)
RANK_GRID = Grid([{"n_components": k} for k in (200, 250, 300)], 10)


class Trial(NamedTuple):
    """A fitted model and its ROC AUC on held-out rows."""

    model: PipelineModel
    auc: float | None


@dataclass(frozen=True)
class SearchResult:
    """Grid search results, one trial per setting. `model` is the best, refitted if requested."""

    settings: Sequence[Hyperparameters]
    trials: Sequence[Trial]
    best: int
    n_fit: int
    n_validation: int
    model: PipelineModel

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return each setting with its `n_fit`, `n_validation`, `validation_auc` and `is_best`."""
        sql_types = {int: "INT", float: "DOUBLE"}
        fields = [
            f"{name} {sql_types[type(value)]}"
            for name, value in self.settings[0].items()
        ]
        fields.append(
            "n_fit BIGINT, n_validation BIGINT, validation_auc DOUBLE, is_best BOOLEAN"
        )
        rows = [
            (
                *setting.values(),
                self.n_fit,
                self.n_validation,
                trial.auc,
                index == self.best,
            )
            for index, (setting, trial) in enumerate(zip(self.settings, self.trials))
        ]
        return create_small_dataframe(spark, rows, ", ".join(fields))


@dataclass(frozen=True)
class ComparisonResult:
    """One trial per named recipe, ordered by descending AUC and then by name."""

    trials: Mapping[str, Trial]
    n_train: int
    n_test: int

    @property
    def winner(self) -> PipelineModel:
        return next(iter(self.trials.values())).model


def train(recipe: Recipe, df: DataFrame) -> PipelineModel:
    """Fit a recipe. The model takes raw `text` and adds `probability` and `sentiment`."""
    posts = _extract_terms([recipe], df)
    with cached(posts) if recipe.rereads_posts else nullcontext():
        return _build_pipeline_model(recipe, _fit_one(recipe, posts))


def tune(recipe: Recipe, df: DataFrame, grid: Grid, refit: bool = True) -> SearchResult:
    """Run a grid search and select the setting with the highest validation ROC AUC.

    Validation rows are held out by a hash of `line_id` and excluded from fitting the candidates,
    including their vocabularies. With `refit`, the best setting is then fitted to all rows.
    """
    return tune_recipes([recipe], df, grid, refit)[0]


def tune_recipes(
    recipes: Sequence[Recipe], df: DataFrame, grid: Grid, refit: bool = True
) -> list[SearchResult]:
    """`tune` several recipes. They share their text steps, so they must use the same stop words."""

    def run_grid_search(recipe: Recipe) -> SearchResult:
        is_validation = F.col("held_out")
        n_settings = len(grid.settings)
        recipe = _tune_unset_params(recipe, posts.filter(~is_validation))
        refits = fitted = None
        if refit and recipe.fits_both_ways:
            shared, candidates = recipe.fit(posts, grid.settings, is_validation)
            refits = [[*shared, *stages] for stages in candidates[:n_settings]]
            fitted = CandidateStages(shared, candidates[n_settings:])
        trials = _evaluate_settings(recipe, posts, grid.settings, is_validation, fitted)
        best = trials.index(max(trials, key=_trial_score))
        logger.info(
            "Best setting %s, validation AUC %s", grid.settings[best], trials[best].auc
        )
        model = trials[best].model
        if refit:
            stages = (
                refits[best] if refits else _fit_one(recipe, posts, grid.settings[best])
            )
            model = _build_pipeline_model(recipe, stages)
        return SearchResult(grid.settings, trials, best, n_fit, n_val, model)

    held_out = is_held_out(F.col("line_id"), grid.held_out_percent).alias("held_out")
    with cached(_extract_terms(recipes, df, held_out)) as posts:
        n_fit, n_val = posts.agg(
            F.count_if(~F.col("held_out")), F.count_if("held_out")
        ).first()
        return fit_concurrently(posts, run_grid_search, recipes)


def compare(
    recipes: Mapping[str, Recipe], train_df: DataFrame, test_df: DataFrame
) -> ComparisonResult:
    """Fit all recipes concurrently on one training set and evaluate them on one test set.

    The recipes share their text steps, so they must use the same stop words.
    """
    names = sorted(recipes)
    candidates = [recipes[name] for name in names]
    with cached(_extract_terms(candidates, train_df)) as posts:
        n_train = posts.count()
        fitted = fit_concurrently(
            posts, lambda recipe: _fit_one(recipe, posts), candidates
        )
    scorers = [
        (stages, recipe.ranking_score()) for stages, recipe in zip(fitted, candidates)
    ]
    aucs = _compute_aucs(_extract_terms(candidates, test_df), scorers)
    trials = zip(
        names, map(Trial, map(_build_pipeline_model, candidates, fitted), aucs)
    )
    ranked = sorted(trials, key=lambda item: -_trial_score(item[1]))
    return ComparisonResult(dict(ranked), n_train, test_df.count())


def model_auc(model: PipelineModel, df: DataFrame) -> float | None:
    """Return a model's ROC AUC on labelled rows, or None if either class is missing."""
    return _compute_aucs(
        df.select("text", TARGET), [(model.stages, F.col("probability"))]
    )[0]


def _extract_terms(
    recipes: Sequence[Recipe], df: DataFrame, *extra_cols: Column
) -> DataFrame:
    steps = merge_steps(*(recipe.features.text_steps for recipe in recipes))
    term_cols = dict.fromkeys(
        column for recipe in recipes for column in recipe.features.sizes
    )
    if any(recipe.open_settings() for recipe in recipes):
        extra_cols = *extra_cols, (fast_bucket(F.col("line_id")) % 10 == 0).alias(
            _IS_VALIDATION
        )
    return apply_steps(steps, repartition_by_text_size(df)).select(
        TARGET, *term_cols, *extra_cols
    )


def _fit_one(
    recipe: Recipe, posts: DataFrame, setting: Hyperparameters | None = None
) -> list[Transformer]:
    shared, (candidate,) = _tune_unset_params(recipe, posts).fit(posts, [setting or {}])
    return [*shared, *candidate]


def _evaluate_settings(
    recipe: Recipe,
    posts: DataFrame,
    settings: Sequence[Hyperparameters],
    is_validation: Column,
    fitted: CandidateStages | None = None,
) -> list[Trial]:
    shared, candidates = fitted or recipe.fit(posts.filter(~is_validation), settings)
    validation_df = apply_steps(shared, posts.filter(is_validation))
    aucs = _compute_aucs(
        validation_df, [(stages, recipe.ranking_score()) for stages in candidates]
    )
    return [
        Trial(_build_pipeline_model(recipe, [*shared, *stages]), auc)
        for stages, auc in zip(candidates, aucs)
    ]


def _tune_unset_params(recipe: Recipe, posts: DataFrame) -> Recipe:
    """Tune a recipe's unset hyperparameters by greedy coordinate ascent on validation AUC.

    Each iteration advances one hyperparameter to its next value. A hyperparameter is frozen once
    its next value fails to improve the AUC by more than the recipe's `min_gain`.
    """
    search_space = recipe.open_settings()

    def get_setting(indices: Mapping[str, int]) -> Hyperparameters:
        return {name: search_space[name][index] for name, index in indices.items()}

    best, best_score = dict.fromkeys(search_space, 0), None
    active = (
        []
        if not search_space or posts.filter(~F.col(_IS_VALIDATION)).isEmpty()
        else list(search_space)
    )
    while active := [
        name for name in active if best[name] + 1 < len(search_space[name])
    ]:
        steps = {name: best | {name: best[name] + 1} for name in active}
        candidates = [*steps.values(), best] if best_score is None else steps.values()
        trials = _evaluate_settings(
            recipe, posts, [*map(get_setting, candidates)], F.col(_IS_VALIDATION)
        )
        scores = dict(zip(active, map(_trial_score, trials)))
        threshold = (
            _trial_score(trials[-1]) if best_score is None else best_score
        ) + recipe.min_gain
        if active := [name for name in active if scores[name] > threshold]:
            best_param = max(active, key=scores.get)
            best, best_score = steps[best_param], scores[best_param]
            logger.info("Validation AUC %s at %s", best_score, get_setting(best))
    return replace(recipe, **get_setting(best))


def _build_pipeline_model(
    recipe: Recipe, fitted: Sequence[Transformer]
) -> PipelineModel:
    return PipelineModel([*recipe.features.text_steps, *fitted])


def _trial_score(trial: Trial) -> float:
    return -1.0 if trial.auc is None else trial.auc


def _compute_aucs(
    posts: DataFrame, scorers: Iterable[tuple[Sequence[Transformer], Column]]
) -> list[float | None]:
    """Compute the ROC AUC of each (stages, score column) pair in a single pass."""
    score_cols = []
    for stages, score in scorers:
        score_cols.append(f"score_{len(score_cols)}")
        posts = apply_steps(stages, posts).select(
            *posts.columns, score.alias(score_cols[-1])
        )
    exploded_scores = F.posexplode(F.array(*score_cols)).alias("scorer", "score")
    scores = posts.select(F.col(TARGET).alias("label"), exploded_scores)
    with scratch_space(posts.sparkSession):
        auc_df = auc_by_group(
            scores, ["scorer"], F.col("score"), {"binary": BinaryTask([1], [0])}
        )
        auc_by_scorer = dict(auc_df.select("scorer", "auc").collect())
    return [auc_by_scorer.get(index) for index in range(len(score_cols))]
