"""Linear and logistic regression on categorical features, with one coefficient per category."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewledger.sources.workspace import job_scratch

# Each of the solver's many iterations is a Spark job, so tasks need enough rows to offset the scheduling overhead.
CELLS_PER_TASK = 500_000

# The model is held on the driver and sent to every task. Each category is stored in it as a 64-bit hash.
MAX_MODEL_BYTES = 64 * 1024 * 1024
BYTES_PER_VALUE = 32

_MAX_CATEGORIES = 2**31 - 1
_SOLVER_PARAMS = {"weightCol": "weight", "maxIter": 300, "tol": 1e-9}


def fit_and_predict(
    train_df: DataFrame,
    subjects: DataFrame,
    feature_columns: Sequence[str],
    *,
    family: str,
    shrinkage: float,
    default: float,
    model_bytes: int = MAX_MODEL_BYTES,
) -> DataFrame:
    """Fit a model of ``label`` on ``train_df`` and add a ``prediction`` column to ``subjects``.

    ``family`` is ``gaussian`` for linear regression or ``binomial`` for logistic regression. Each category,
    including null, gets a coefficient with L2 regularization of strength ``shrinkage``, and categories unseen
    in training contribute nothing. Features are sparse and fitted with L-BFGS, so memory is linear rather than
    quadratic in the number of categories. Training rows with identical features are first aggregated into one
    weighted row, which leaves the fit unchanged. If there are no training rows, the prediction is ``default``.

    Categories are hashed, so no raw text reaches the driver, and are counted before they are collected.
    A model that would exceed ``model_bytes`` raises ``ValueError``; categories are never merged or dropped.
    """
    tokens = F.array(
        *(
            F.expr(f"hex(xxhash64('{name}', string({name})))")
            for name in feature_columns
        )
    ).alias("tokens")
    exact_mean = F.expr("double(avg(CAST(label AS DECIMAL(24,12)))) AS label")
    cells = train_df.groupBy(tokens).agg(
        exact_mean, F.expr("double(count(*)) AS weight")
    )
    cardinality_sql = " + ".join(
        f"approx_count_distinct(tokens[{index}])"
        for index in range(len(feature_columns))
    )
    min_label, max_label, cell_count, category_count = cells.selectExpr(
        "min(label)", "max(label)", "count(*)", cardinality_sql
    ).first()
    if min_label == max_label:
        return subjects.withColumn(
            "prediction", F.lit(default if min_label is None else min_label)
        )
    if category_count * BYTES_PER_VALUE > model_bytes:
        raise ValueError(
            f"The traits have about {category_count} values, too many for a model of {model_bytes} bytes"
        )

    cells = (
        cells.repartition(1 + cell_count // CELLS_PER_TASK, "tokens")
        .sortWithinPartitions("tokens")
        .persist()
    )
    try:
        encoder = CountVectorizer(
            inputCol="tokens", outputCol="features", vocabSize=_MAX_CATEGORIES
        ).fit(cells)
        fit_predict = {
            "gaussian": _fit_predict_linear,
            "binomial": _fit_predict_logistic,
        }[family]
        predictions = fit_predict(
            encoder.transform(cells),
            encoder.transform(subjects.select("*", tokens)),
            shrinkage,
        )
    finally:
        cells.unpersist()
    return predictions.select(*subjects.columns, "prediction")


def _fit_predict_linear(
    cells: DataFrame, subjects: DataFrame, shrinkage: float
) -> DataFrame:
    return (
        LinearRegression(solver="l-bfgs", regParam=shrinkage, **_SOLVER_PARAMS)
        .fit(cells)
        .transform(subjects)
    )


def _fit_predict_logistic(
    cells: DataFrame, subjects: DataFrame, shrinkage: float
) -> DataFrame:
    outcomes = cells.selectExpr(
        "features",
        "stack(2, 1D, weight * label, 0D, weight * (1 - label)) AS (label, weight)",
    )
    model = LogisticRegression(
        regParam=shrinkage, standardization=False, **_SOLVER_PARAMS
    ).fit(outcomes.filter("weight > 0"))
    predictions = _strip_training_summary(cells.sparkSession, model).transform(subjects)
    return predictions.withColumn("prediction", vector_to_array("probability")[1])


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary, so that it can be sent to tasks.

    A newly fitted model references its session through the summary, and a session that has observed metrics cannot be
    serialized.
    """
    with job_scratch(spark) as scratch_dir:
        model.save(f"{scratch_dir}/model")
        return LogisticRegressionModel.load(f"{scratch_dir}/model")
