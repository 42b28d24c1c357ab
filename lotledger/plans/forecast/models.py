"""Regression models that predict a price from lagged prices, year built and postal area."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.base import Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.errors import InputError
from lotledger.operators.pruning import prune_forest
from lotledger.operators.training import estimate_pass_memory_mb, training_layout
from lotledger.operators.trees import ForestExplainer
from lotledger.plans.forecast.features import (
    is_training,
    label_column,
    lag_price_columns,
)
from lotledger.settings import DEFAULTS, StudySettings
from lotledger.sources.files import Location

# maxBins is sized so that trees can split between any two price buckets up to this price.
_MAX_PRICE = 1e12


@dataclass(frozen=True)
class PriceModel:
    """A fitted model, including its postal area index and preprocessing stages."""

    pipeline: PipelineModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        if not Location(spark, path).exists():
            raise InputError(f"there is no saved model at {path}")
        return cls(PipelineModel.load(path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, overwriting any existing one at ``path``."""
        Location(spark, path).require_replaceable()
        self.pipeline.write().overwrite().save(path)

    @property
    def areas(self) -> list[str]:
        """The indexed postal areas, including those found only in holdout rows."""
        return list(self.pipeline.stages[0].labelsArray[0])

    def predict(
        self, rows: DataFrame, price_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add ``output_col``, the predicted price for the year after ``price_cols`` (oldest first).

        ``rows`` must also contain ``year_built`` and ``fsa``.
        """
        scored = self.pipeline.transform(_with_lags(rows, price_cols))
        return scored.select(*rows.columns, self._prediction().alias(output_col))

    def _prediction(self) -> Column:
        return F.col("prediction")


class PriceForest(PriceModel):
    """Random forest price model. It cannot extrapolate beyond the prices seen in training.

    At a split on area, an unseen area follows both branches, weighted by their training row counts.
    """

    @property
    def for_known_areas(self) -> PriceModel:
        """The same forest scored without a Python UDF, for rows whose areas are all known."""
        return PriceModel(self.pipeline)

    def importances(self) -> list[float]:
        """Return the feature importances, ordered as lagged prices, year built and area."""
        return self.pipeline.stages[-1].featureImportances.toArray().tolist()

    def attribute(
        self, rows: DataFrame, price_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add ``output_col``, the dollar contributions of ``price_cols``, year built and area."""
        transformed = self.pipeline.transform(_with_lags(rows, price_cols))
        return transformed.select(
            *rows.columns, self._paths.contributions(self._inputs()).alias(output_col)
        )

    @cached_property
    def _paths(self) -> ForestExplainer:
        return ForestExplainer(SparkSession.active(), self.pipeline.stages[-1])

    def _prediction(self) -> Column:
        # MLlib would group a category unseen in training with the most expensive at every split.
        unseen_area_features = F.when(F.col("area") >= len(self.areas), self._inputs())
        return F.coalesce(self._paths.output(unseen_area_features), "prediction")

    def _inputs(self) -> Column:
        *numeric_features, area = map(F.col, self.pipeline.stages[-2].getInputCols())
        return F.array(*numeric_features, F.when(area < len(self.areas), area)).cast(
            "array<double>"
        )


@dataclass(frozen=True)
class TrainingSet:
    """Training examples prepared for reproducible fits. Create one with ``training_set``.

    Tree models treat area as a single nominal feature. One split can then separate any subset of
    areas, and per-example cost does not grow with the area count as with one-hot encoding.
    """

    examples: DataFrame
    preparation: list[Transformer]
    n_examples: int
    n_areas: int
    settings: StudySettings
    _forests: dict[int, PipelineModel] = field(
        default_factory=dict, init=False, compare=False
    )

    def fit_forest(self, max_depth: int | None = None) -> PriceForest:
        """Fit a random forest that considers all features at every split.

        Forests fitted on these examples share their top levels, so a cached deeper forest is pruned
        instead of training again. When comparing depths, fit the deepest first.
        """
        params = self.settings.forest
        depth = max_depth or params.max_depth
        if larger_depths := [
            cached_depth for cached_depth in self._forests if cached_depth > depth
        ]:
            deeper_forest = self._forests[min(larger_depths)].stages[-1]
            pruned_forest = prune_forest(
                self.examples.sparkSession, deeper_forest, depth
            )
            self._forests[depth] = PipelineModel([*self.preparation, pruned_forest])
        else:
            forest = RandomForestRegressor(
                numTrees=params.trees, maxDepth=depth, featureSubsetStrategy="all"
            )
            self._forests[depth] = self._fit(forest)
        return PriceForest(self._forests[depth])

    def fit_boosted(self, n_trees: int = 10, max_depth: int = 6) -> PriceModel:
        """Fit gradient-boosted regression trees."""
        return PriceModel(
            self._fit(GBTRegressor(maxIter=n_trees, maxDepth=max_depth, stepSize=0.3))
        )

    def fit_linear(self) -> PriceModel:
        """Fit ordinary least squares, one-hot encoding areas with the largest as the reference."""
        reference_area = self.n_areas - 1
        feature_cols = [*_lag_names(len(self.settings.report_years)), "year_built"]
        stages = []
        if reference_area:
            feature_cols.append("indicators")
            # Areas without training rows have no coefficient, so map them to the reference area.
            stages.append(
                _build_sql_transformer(f"least(area, {reference_area}) AS area_number")
            )
            stages.append(OneHotEncoder(inputCol="area_number", outputCol="indicators"))
        pipeline = Pipeline(
            stages=[*stages, _build_assembler(*feature_cols), LinearRegression()]
        )
        model = pipeline.fit(self.examples.drop("features"))
        return PriceModel(PipelineModel([self.preparation[0], *model.stages]))

    def _fit(self, estimator: RandomForestRegressor | GBTRegressor) -> PipelineModel:
        n_price_buckets = math.ceil(
            math.log(_MAX_PRICE) / self.settings.forest.price_step
        )
        estimator.setMaxBins(max(n_price_buckets, self.n_areas)).setSeed(
            self.settings.seed
        )
        n_bins = len(self.preparation[-1].getInputCols()) * estimator.getMaxBins()
        estimator.setMaxMemoryInMB(estimate_pass_memory_mb(self.n_examples, n_bins))
        return PipelineModel([*self.preparation, estimator.fit(self.examples)])


@contextmanager
def training_set(
    rows: DataFrame, is_example: Column, settings: StudySettings = DEFAULTS
) -> Iterator[TrainingSet]:
    """Yield a training set of the model rows matching ``is_example``, cached until exit.

    The area index covers all ``rows``. They are scanned twice, so pass a materialised DataFrame.
    """
    # Three-character area codes have bounded cardinality, so they are safe to collect.
    area_counts = dict(rows.groupBy("fsa").agg(F.count_if(is_example)).collect())
    n_areas = sum(count > 0 for count in area_counts.values())
    if not n_areas:
        raise InputError("there are no complete price histories to learn from")
    # Index areas with examples first, so the trees never have more categories than examples.
    area_names = sorted(
        area_counts, key=lambda name: (area_counts[name] == 0, area_counts[name], name)
    )
    area_indexer = StringIndexerModel.from_labels(
        area_names, "fsa", "area", handleInvalid="keep"
    )

    price_cols = lag_price_columns(settings.anchor_year, settings)
    bucket_exprs = {
        f"{lag}_step": f"floor(signum({lag}) * log1p(abs({lag})) / {settings.forest.price_step})"
        for lag in _lag_names(len(price_cols))
    }
    bucketiser = _build_sql_transformer(
        ", ".join(f"{expr} AS {name}" for name, expr in bucket_exprs.items())
    )
    assembler = _build_assembler(*bucket_exprs, "year_built", "area")

    label = F.col(label_column(settings)).cast("double").alias("label")
    train_rows = rows.filter(is_example).select(*price_cols, "year_built", "fsa", label)
    with training_layout(train_rows) as cached_rows:
        indexed = area_indexer.transform(
            bucketiser.transform(_with_lags(cached_rows, price_cols))
        )
        area_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_areas}}
        examples = assembler.transform(indexed.withMetadata("area", area_metadata))
        stages = [area_indexer, bucketiser, assembler]
        yield TrainingSet(
            examples, stages, sum(area_counts.values()), n_areas, settings
        )


def fit_forest(rows: DataFrame, settings: StudySettings = DEFAULTS) -> PriceForest:
    """Fit the configured forest on the training split, indexing the areas of all model rows.

    ``rows`` is scanned several times, so pass a materialised DataFrame.
    """
    with training_set(rows, is_training(), settings) as train_set:
        return train_set.fit_forest()


def _lag_names(n_lags: int) -> list[str]:
    return [f"lag_{lag}" for lag in range(n_lags, 0, -1)]


def _with_lags(rows: DataFrame, price_cols: Sequence[str]) -> DataFrame:
    lags = zip(_lag_names(len(price_cols)), price_cols)
    return rows.withColumns(
        {lag: F.col(price_col).cast("double") for lag, price_col in lags}
    )


def _build_sql_transformer(select_exprs: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {select_exprs} FROM __THIS__")


def _build_assembler(*columns: str) -> VectorAssembler:
    return VectorAssembler(inputCols=list(columns), outputCol="features")
