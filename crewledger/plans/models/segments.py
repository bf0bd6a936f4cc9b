"""Clustering of employees by pay mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.plans.compensation.loans import LOAN_KINDS
from crewledger.plans.compensation.variable_pay import CATEGORIES
from crewledger.sources.workspace import checkpoint

PAY_MIX_COMPONENTS = {
    "salary": ("salary",),
    "variable": CATEGORIES,
    "loan": LOAN_KINDS,
    "equity": ("vest",),
}
SHARE_COLUMNS = tuple(f"{component}_share" for component in PAY_MIX_COMPONENTS)


def compute_pay_mix(incomes: DataFrame) -> DataFrame:
    """Compute each login's :data:`SHARE_COLUMNS` from one window's income. Negative amounts count as zero."""
    amounts = {
        component: f"double(greatest({' + '.join(columns)}, 0))"
        for component, columns in PAY_MIX_COMPONENTS.items()
    }
    return (
        incomes.selectExpr("*", f"{' + '.join(amounts.values())} AS whole")
        .filter("whole > 0")
        .selectExpr(
            "login",
            *(
                f"{amount} / whole AS {component}_share"
                for component, amount in amounts.items()
            ),
        )
    )


def segment_pay_mix(
    pay_mix: DataFrame, num_segments: int = 5, num_runs: int = 2
) -> DataFrame:
    """Add a k-means ``segment`` to each pay mix, using the lowest-cost model of several seeded runs.

    Many employees receive only salary, so identical mixes are aggregated into one weighted point.
    """
    features_df = checkpoint(
        pay_mix.withColumn("features", array_to_vector(F.array(*SHARE_COLUMNS)))
    )
    weighted_points = checkpoint(
        features_df.groupBy("features").agg(F.expr("double(count(*)) AS weight"))
    )
    if weighted_points.limit(2).count() < 2:
        return features_df.drop("features").withColumn("segment", F.lit(0))
    k_means = KMeans(
        k=num_segments, weightCol="weight", predictionCol="segment", tol=1e-3
    )
    models = [k_means.setSeed(seed).fit(weighted_points) for seed in range(num_runs)]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
