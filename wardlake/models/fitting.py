"""Shared helpers for fitting models and publishing predictions."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.sources import Store


def as_features(features: Mapping[str, Column]) -> list[Column]:
    """Cast features to double. Nulls are imputed with 0, so features should be centred on a typical value."""
    return [
        F.zeroifnull(value.cast("double")).alias(name)
        for name, value in features.items()
    ]


def fit(
    estimator: Estimator, train_df: DataFrame, feature_cols: Iterable[str]
) -> PipelineModel | None:
    """Fit a pipeline on the given feature columns, or return None if the training set is empty."""
    if train_df.isEmpty():
        return None
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            estimator,
        ]
    ).fit(train_df)


def publish_predictions(
    output: str | None,
    predictions: DataFrame,
    compute_metrics: Callable[[DataFrame], DataFrame],
    model: PipelineModel | None = None,
    **tables: DataFrame,
) -> DataFrame:
    """Publish ``predictions``, their metrics and any extra ``tables`` together, and return the stored predictions.

    If ``output`` is set, the fitted model is also saved and its path recorded in the store's ``model`` metadata.
    """
    store = Store(predictions.sparkSession, output)
    written = store.write("predictions", predictions)
    model_path = (
        f"{store.folder.uri}/{store.new_folder('model')}" if output and model else None
    )
    if model_path:
        model.save(model_path)
    metrics = store.write("quality", compute_metrics(store.read(written)))
    store.publish(
        {"predictions": written, "quality": metrics, **store.write_all(tables)},
        {"model": model_path},
    )
    return store["predictions"]
