"""Shared ML helpers: deterministic train/test splits, missing-value handling, model persistence and evaluation.

Examples are rows with a `label`, a `split` and a struct of numeric `inputs`.
"""

import logging

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    isnull,
    lit,
    sqrt,
    when,
    xxhash64,
)

from weirworks.functions.values import clamp, quoted
from weirworks.operators.frames import repartition_if_small
from weirworks.operators.sampling import seeded_hash
from weirworks.sources.parquet import write_parquet
from weirworks.storage import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

TEST_FRACTION = 0.2

# A small ridge penalty keeps the fit stable when features are nearly collinear, such as two discharge measures.
REG_PARAM = 1e-3

# Spark estimators require an iteration limit. With this value, only the convergence tolerance stops training.
UNLIMITED_ITERATIONS = 2**31 - 1


def train_test_split_column(
    label_col: str, seed: int, *group_cols: Column | str
) -> Column:
    """Assign rows to "train" or "test" by hashing `group_cols`, so that each group stays in one split.

    Rows with a null label are marked "unlabelled".
    """
    normalised_hash = seeded_hash(seed, *group_cols) / 2.0**64 + 0.5
    return (
        when(isnull(label_col), "unlabelled")
        .when(normalised_hash < TEST_FRACTION, "test")
        .otherwise("train")
        .alias("split")
    )


def fit_predict_regressor(
    examples: DataFrame, folder: str, low: float, high: float
) -> DataFrame:
    """Fit a linear regression and add a `prediction` column clamped to [`low`, `high`].

    If there are no training rows, the prediction is the midpoint of that range. Otherwise the model is saved to
    `<folder>/model` and reloaded for scoring. `<folder>/report` compares its test RMSE with a baseline that always
    predicts the training mean.
    """
    examples, metrics = materialize_with_metrics(
        examples, mean=F.expr("avg(if(split = 'train', label, NULL))")
    )
    if metrics["mean"] is None:
        log.warning("There are no training rows, so no model is saved in %s.", folder)
        return examples.withColumn("prediction", lit((low + high) / 2))

    examples = _with_features(examples)
    model = LinearRegression(regParam=REG_PARAM, solver="normal").fit(
        examples.filter("split = 'train'")
    )
    scored = (
        _save_and_reload(model, folder)
        .transform(examples)
        .withColumn("prediction", clamp(col("prediction"), low, high))
    )
    rmse_exprs = [
        sqrt(avg(F.pow(col("label") - prediction, 2)))
        for prediction in (col("prediction"), metrics["mean"])
    ]
    _write_report(scored, "rmse", *rmse_exprs, folder)
    return scored


def fit_predict_classifier(
    examples: DataFrame, folder: str, max_training_rows: int
) -> DataFrame:
    """Fit a logistic regression and add a string `prediction` column, which is null if there are no training rows.

    Training sets larger than `max_training_rows` are downsampled to that size by hashing the first column. Every
    label in the sample becomes a class. The model is saved to `<folder>/model` and reloaded for scoring.
    `<folder>/report` compares its test accuracy with a majority-class baseline and records the number of training
    rows and iterations.
    """
    examples, metrics = materialize_with_metrics(
        examples, training=F.expr("count_if(split = 'train')")
    )
    training = examples.filter("split = 'train'")
    key = examples.columns[0]
    if metrics["training"] > max_training_rows:
        training = repartition_if_small(
            materialize(training.orderBy(xxhash64(key), key).limit(max_training_rows))
        )
    class_counts = dict(
        training.groupBy("label").count().orderBy(desc("count"), "label").collect()
    )
    if not class_counts:
        log.warning("There are no training rows, so no model is saved in %s.", folder)
        return examples.withColumn("prediction", lit(None).cast("string"))

    classes = list(class_counts)
    label_indexer = StringIndexerModel.from_labels(
        classes, inputCol="label", outputCol="label_no"
    )
    estimator = LogisticRegression(
        labelCol="label_no",
        predictionCol="predicted_no",
        regParam=REG_PARAM,
        maxIter=UNLIMITED_ITERATIONS,
        tol=1e-3,
    )
    model = estimator.fit(label_indexer.transform(_with_features(training)))
    label_decoder = IndexToString(
        inputCol="predicted_no", outputCol="prediction", labels=classes
    )
    scored = _save_and_reload(PipelineModel([model, label_decoder]), folder).transform(
        _with_features(examples)
    )
    accuracy_exprs = [
        avg((col("label") == prediction).cast("double"))
        for prediction in (col("prediction"), classes[0])
    ]
    training_stats = {
        "training_rows": sum(class_counts.values()),
        "iterations": model.summary.totalIterations,
    }
    _write_report(scored, "accuracy", *accuracy_exprs, folder, **training_stats)
    return scored


def _with_features(examples: DataFrame) -> DataFrame:
    """Assemble `features` from zero-filled inputs and missing indicators, so the model learns its own imputation."""
    input_cols = [
        f"inputs.{quoted(name)}" for name in examples.schema["inputs"].dataType.names
    ]
    exprs = [
        expr
        for column in input_cols
        for expr in (f"coalesce(double({column}), 0)", f"double({column} IS NULL)")
    ]
    features = {f"_feature_{index}": F.expr(expr) for index, expr in enumerate(exprs)}
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(examples.withColumns(features)).drop("inputs", *features)


def _save_and_reload(model: Transformer, folder: str) -> Transformer:
    model.write().overwrite().save(f"{folder}/model")
    return type(model).load(f"{folder}/model")


def _write_report(
    scored: DataFrame,
    metric: str,
    model_score: Column,
    baseline_score: Column,
    folder: str,
    **stats: int,
) -> None:
    report = scored.filter("split = 'test'").agg(
        lit(metric).alias("metric"),
        count("*").alias("test_rows"),
        model_score.alias("model"),
        baseline_score.alias("baseline"),
    )
    write_parquet(
        report.withColumns({name: lit(value) for name, value in stats.items()}),
        f"{folder}/report",
    )
