"""Pipeline stage that fits vocabularies and converts term arrays to feature vectors."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwire.frames import map_lookup, explode_variants
from moodwire.functions.vectors import (
    Vocabulary,
    bag_of_terms,
    feature_vector,
    vector_size,
)
from moodwire.models.stages import FittedStage, Stage, param
from moodwire.operators.labelling import TARGET
from moodwire.operators.vocabulary import (
    DEFAULT_MIN_POSTS,
    chi_squared_score,
    rank_terms,
)
from moodwire.workspace import scratch_space

FEATURES = "features"


class _VectorizerParams(Stage, HasInputCols, HasOutputCol):
    DEFAULTS = {"outputCol": FEATURES, "weighting": "tfidf"}

    weighting = param(
        "weighting", "'tfidf' (idf times share of the post), 'count' or 'presence'"
    )


class TermVectorizerModel(FittedStage, _VectorizerParams, Model):
    """Concatenates one separately weighted block per column of terms into a sparse vector."""

    terms = param("terms", "for each input column, its terms in index order")
    idf = param(
        "idf", "for each input column, the inverse document frequency of each term"
    )

    @property
    def vocabularies(self) -> list[Vocabulary]:
        return list(
            map(Vocabulary, self.getOrDefault(self.terms), self.getOrDefault(self.idf))
        )

    def truncated(self, sizes: Sequence[int]) -> TermVectorizerModel:
        """Return a copy with vocabularies truncated to `sizes`, as if fitted with those sizes."""
        pairs = {
            key: zip(self.getOrDefault(key), sizes) for key in (self.terms, self.idf)
        }
        return self.copy(
            {key: [values[:size] for values, size in pairs[key]] for key in pairs}
        )

    def to_table(self) -> pa.Table:
        blocks = zip(
            self.getInputCols(), *map(self.getOrDefault, [self.terms, self.idf])
        )
        schema = pa.schema(
            {"block": pa.string(), "terms": pa.string(), "idf": pa.float64()}
        )
        return pa.concat_tables(
            pa.table([[block] * len(terms), terms, idf], schema=schema)
            for block, terms, idf in blocks
        )

    def restore(self, table: pa.Table) -> None:
        blocks = [
            table.filter(pc.field("block") == block) for block in self.getInputCols()
        ]
        terms, idf = (
            [rows[name].to_pylist() for rows in blocks] for name in ("terms", "idf")
        )
        self.setParams(terms=terms, idf=idf)

    def bags(self, posts: DataFrame, key: str, *fields: str) -> DataFrame:
        """Return one row per post and `block`, with `key` and the given `bag_of_terms` fields."""
        blocks = self.getInputCols()
        bags = (
            bag_of_terms(F.col(block), vocabulary, *fields).alias(block)
            for block, vocabulary in zip(blocks, self.vocabularies)
        )
        exploded = explode_variants(
            {"block": F.lit(name), "bag": F.col(name)} for name in blocks
        )
        return (
            posts.select(key, *bags).select(key, exploded).select(key, "block", "bag.*")
        )

    def cells(self, posts: DataFrame, key: str) -> DataFrame:
        """Return one row per post and in-vocabulary term.

        The columns are `key`, `feature_index`, `block`, `term`, `tf` and `tfidf`.
        """
        offsets = accumulate(map(len, self.vocabularies), initial=0)
        offset = map_lookup(F.col("block"), dict(zip(self.getInputCols(), offsets)))
        array_cols = "indices", "terms", "counts", "weights"
        bags = self.bags(posts, key, "n_known", *array_cols)
        return bags.select(
            key, "block", "n_known", F.inline(F.arrays_zip(*array_cols))
        ).select(
            key,
            (offset + F.col("indices")).alias("feature_index"),
            "block",
            F.col("terms").alias("term"),
            (F.col("counts") / F.col("n_known")).alias("tf"),
            F.col("weights").alias("tfidf"),
        )

    def _transform(self, posts: DataFrame) -> DataFrame:
        blocks = [F.col(name) for name in self.getInputCols()]
        vector = feature_vector(
            blocks, self.vocabularies, self.getOrDefault(self.weighting)
        )
        # Record the vector size so downstream stages don't run a job to read the first row.
        metadata = {"ml_attr": {"num_attrs": vector_size(self.vocabularies)}}
        output_col = self.getOutputCol()
        return posts.drop(output_col).select(
            "*", vector.alias(output_col, metadata=metadata)
        )


class TermVectorizer(_VectorizerParams, Estimator):
    """Fits a vocabulary with inverse document frequencies to each input column, in one pass."""

    DEFAULTS = {
        **_VectorizerParams.DEFAULTS,
        "minPosts": DEFAULT_MIN_POSTS,
        "mostTelling": None,
    }

    sizes = param(
        "sizes", "for each input column, how many of its most frequent terms to keep"
    )
    minPosts = param("minPosts", "the number of posts in which a term must occur")
    mostTelling = param(
        "mostTelling",
        "for each input column, how many terms remain when its vocabulary is narrowed to those "
        "most associated with the target; None leaves it whole",
    )

    def _fit(self, posts: DataFrame) -> TermVectorizerModel:
        return self.fit_each(posts, [self.getOrDefault(self.mostTelling)])[0]

    def fit_each(
        self, posts: DataFrame, top_k_options: Sequence[Sequence[int] | None]
    ) -> list[TermVectorizerModel]:
        """Fit one model per `mostTelling` feature selection setting, counting terms only once."""
        sizes = dict(
            zip(self.getInputCols(), self.getOrDefault(self.sizes), strict=True)
        )
        target = TARGET if any(top_k_options) else None
        with scratch_space(posts.sparkSession):
            ranked = rank_terms(posts, sizes, self.getOrDefault(self.minPosts), target)
            return [self._model(ranked, top_k) for top_k in top_k_options]

    def _model(
        self, ranked: DataFrame, top_k: Sequence[int] | None
    ) -> TermVectorizerModel:
        blocks = self.getInputCols()
        if top_k:
            ranked = _select_top_features(ranked, dict(zip(blocks, top_k, strict=True)))
        terms = F.col("term").alias("terms")
        vocab_table = ranked.select("block", "term_index", terms, "idf").toArrow()
        weighting = self.getOrDefault(self.weighting)
        column_params = {"inputCols": blocks, "outputCol": self.getOutputCol()}
        model = TermVectorizerModel(**column_params, weighting=weighting)
        model.restore(vocab_table.sort_by("term_index"))
        return model


def _select_top_features(ranked: DataFrame, sizes: dict[str, int]) -> DataFrame:
    rank_window = Window.partitionBy("block").orderBy(
        chi_squared_score().desc(), "term"
    )
    reranked = ranked.withColumn("place", F.row_number().over(rank_window))
    return reranked.filter(F.col("place") <= map_lookup(F.col("block"), sizes))
