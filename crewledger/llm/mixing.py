"""Mix sources to target weights: full epochs first, then a quality-weighted sample for the remaining budget."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crewledger.llm.frames import lookup_join, unused_column_name
from crewledger.operators.joins import broadcast_if_small, skew_join
from crewledger.sources.workspace import scratch_table

# Buckets per unit of the log-scale sampling key (a factor of e). No bucket holds over 1/2,000 of a source's keys.
BUCKET_DENSITY = 1024

# Sampling weight for documents whose quality is null, NaN or non-positive, so that they are sampled last.
MIN_QUALITY = 1e-30


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(
        F.lit([float(weight) for weight in pattern]), source_index % len(pattern)
    )
    return docs.select("source").distinct().withColumn("weight", weight)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column,
    quality: Column,
    budget: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in a training mix.

    The mix totals ``budget`` times the ``size`` of all documents and is allocated by ``weights``, a table of ``source``
    and ``weight``. Each source is capped at ``max_epochs`` times its own size, and the excess is redistributed. A source
    contributes as many full epochs as fit its target. The remainder is a weighted sample without replacement (Efraimidis
    and Spirakis, 2006): documents are ordered by an exponential variate divided by their ``quality``, and the prefix that
    comes closest to the target gets one extra copy.

    Adds ``size``, ``source_size``, ``target`` and ``copies``. Random values are hashes of ``seed`` and ``doc_id``, so
    results are deterministic. Null is treated as a separate source. Sources without a positive weight and documents with
    a null or zero size get no copies. Rows with the same id, size and quality share a sampling key and are sampled
    together. Long documents are never split, and empty input produces empty output.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "The budget must not be negative, and max_epochs must be positive"
        )
    size = F.greatest(size.cast("long"), F.lit(0))
    quality = F.greatest(
        F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY)
    )
    metrics_col = unused_column_name(docs)
    with_metrics = docs.select(
        "*",
        F.explode(
            F.array(F.struct(size.alias("size"), quality.alias("quality")))
        ).alias(metrics_col),
    )
    size = F.col(metrics_col)["size"]
    key = _sampling_key(
        F.xxhash64(F.lit(seed), "doc_id", metrics_col), F.col(metrics_col)["quality"]
    )

    keys = scratch_table(
        with_metrics.select("source", size.alias("size"), key.alias("key"))
    )
    buckets = scratch_table(
        keys.groupBy("source", _key_bucket()).agg(F.sum("size").alias("band_size"))
    )
    targets = scratch_table(
        _compute_source_targets(buckets, weights, budget, max_epochs)
    )
    plans = skew_join(
        targets,
        _find_cutoff_keys(keys, buckets, targets),
        ["source"],
        "left",
        null_safe=True,
    )

    plan_col = unused_column_name(with_metrics)
    plan = F.col(plan_col)
    copies = plan["epochs"] + F.when(key <= plan["last_key"], 1).otherwise(0)
    output_columns = {
        "size": size,
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": F.when(size > 0, copies).otherwise(0),
    }
    with_plan = lookup_join(
        with_metrics, broadcast_if_small(plans), {"source": F.col("source")}, plan_col
    )
    return with_plan.withColumns(output_columns).drop(metrics_col, plan_col)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of :func:`mix_sources` into one row per copy, numbered by ``epoch`` from 1."""
    return mixed.filter("copies > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), "copies"))
    )


def _sampling_key(random_bits: Column, quality: Column) -> Column:
    """Return the log of an exponential variate with rate ``quality``."""
    uniform = (F.shiftrightunsigned(random_bits, 12) + 0.5) / 2.0**52
    return F.log(-F.log(uniform)) - F.log(F.least(quality, F.lit(1 / MIN_QUALITY)))


def _key_bucket() -> Column:
    return F.floor(F.col("key") * BUCKET_DENSITY).alias("band")


def _compute_source_targets(
    buckets: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a remainder, ``rest``.

    Uses water-filling. Sources are sorted by how soon they reach their cap. For each one, assume that all earlier sources
    are capped and the others share the remaining budget. The largest resulting allocation per unit weight is the final one.
    """
    source_sizes = buckets.groupBy("source").agg(
        F.sum("band_size").alias("source_size")
    )
    source_weights = weights.groupBy("source").agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    size_cap = F.col("source_size") * F.lit(float(max_epochs))
    fill_window = Window.orderBy(
        F.try_divide(size_cap, weight).asc_nulls_last(), "source"
    )
    full_window = fill_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(amount: Column) -> Column:
        return F.coalesce(
            F.sum(amount).over(fill_window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0.0),
        )

    remaining_budget = F.sum("source_size").over(full_window) * float(
        budget
    ) - sum_preceding(size_cap)
    per_weight = F.when(
        weight > 0,
        F.try_divide(
            remaining_budget, F.sum(weight).over(full_window) - sum_preceding(weight)
        ),
    )
    return (
        skew_join(source_sizes, source_weights, ["source"], "left", null_safe=True)
        .withColumn("per_weight", per_weight)
        .withColumn(
            "target",
            F.least(
                size_cap,
                F.coalesce(F.max("per_weight").over(full_window), F.lit(0.0)) * weight,
            ),
        )
        .withColumn(
            "epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .selectExpr(
            "source",
            "source_size",
            "target",
            "epochs",
            "target - epochs * source_size AS rest",
        )
    )


def _find_cutoff_keys(
    keys: DataFrame, buckets: DataFrame, targets: DataFrame
) -> DataFrame:
    """Find each source's sampling cutoff, ``last_key``. Bucket totals locate its bucket, so only that one is sorted."""
    size_before = F.sum("band_size").over(
        Window.partitionBy("source").orderBy("band")
    ) - F.col("band_size")
    cutoff_buckets = (
        skew_join(
            buckets.withColumn("size_before", size_before),
            targets,
            ["source"],
            null_safe=True,
        )
        .filter("size_before < rest AND rest <= size_before + band_size")
        .selectExpr("source", "band", "rest - size_before AS room")
    )
    candidates = skew_join(
        keys.select("*", _key_bucket()),
        broadcast_if_small(cutoff_buckets),
        ["source", "band"],
        null_safe=True,
    )
    key_sizes = candidates.groupBy("source", "band", "room", "key").agg(
        F.sum("size").alias("size")
    )
    midpoint = (
        F.sum("size").over(Window.partitionBy("source").orderBy("key"))
        - F.col("size") / 2
    )
    last_key = F.coalesce(
        F.max(F.when(F.col("middle") <= F.col("room"), F.col("key"))),
        F.col("band") / BUCKET_DENSITY,
    )
    return (
        key_sizes.withColumn("middle", midpoint)
        .groupBy("source", "band")
        .agg(last_key.alias("last_key"))
        .drop("band")
    )
