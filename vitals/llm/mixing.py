"""Mix sources to target weights using hash-based sampling on the document id, without sorting documents.

Each source contributes a number of full passes, plus the documents whose hash is below a threshold. Histograms of
size by hash bucket locate the bucket in which the target is reached, and only that bucket is refined further.
All budgets use the same hash, so a smaller mix is always a subset of a larger one.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from vitals.llm.frames import temp_column_name
from vitals.llm.joins import skew_lookup_join
from vitals.session import Scratch, materialize

# Maps the source column to a weight column. Evaluated on a DataFrame with one row per source.
Weights = Callable[[Column], Column]

_HASH_BITS = 62
# Hash prefix length of each successive histogram. The last one covers only about one document in 16 million.
_HISTOGRAM_BITS = (12, 24, _HASH_BITS)
_PLAN_COLUMNS = ("budget", "source", "source_rows", "source_size", "target", "passes")


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Look up weights by source name. The key `None` matches the null source."""
    return lambda source: coalesce(
        *(
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ),
        lit(float(default))
    )


def cycling_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def get_weight(source: Column) -> Column:
        index = (row_number().over(Window.orderBy(source.asc_nulls_last())) - 1) % len(
            cycle
        )
        return lit([float(weight) for weight in cycle])[index]

    return get_weight


def _sampling_hash(id_column: str, seed: int | Column) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), id_column), 64 - _HASH_BITS)


def _allocate_budgets(
    sizes_df: DataFrame, weights: Weights, budgets: Sequence[float], max_passes: float
) -> DataFrame:
    """Allocate each budget by weight, redistributing any source's shortfall to the others by weight (water-filling).

    Sources are exhausted in order of capacity per unit weight. For each source, assuming that all earlier ones are
    exhausted gives a level (size per unit weight) for the rest. The maximum level leaves nothing to redistribute.
    """
    sources_df = sizes_df.groupBy("source").agg(
        count("*").alias("source_rows"), F.sum("size").alias("source_size")
    )
    weighted_df = sources_df.withColumn(
        "weight", greatest(weights(col("source")).cast("double"), lit(0.0))
    )
    budgets_df = weighted_df.withColumn(
        "budget", explode(lit(sorted({float(budget) for budget in budgets})))
    )
    capacity = col("source_size") * float(max_passes)
    weight = col("weight")
    budget_window = Window.partitionBy("budget")
    ordered_window = budget_window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), "source"
    )
    allocated = coalesce(
        F.sum(capacity).over(ordered_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0.0),
    )
    remaining_weight = (
        F.sum(weight).over(budget_window) - F.sum(weight).over(ordered_window) + weight
    )
    level = try_divide(
        col("budget") * F.sum("source_size").over(budget_window) - allocated,
        remaining_weight,
    )
    levels_df = budgets_df.withColumn("level", when(weight > 0, level).otherwise(0.0))
    targets_df = levels_df.withColumn(
        "target", least(capacity, weight * F.max("level").over(budget_window))
    )
    return targets_df.withColumn(
        "passes", coalesce(floor(try_divide("target", "source_size")), lit(0))
    )


def _build_coarse_histogram(sizes_df: DataFrame) -> DataFrame:
    """Pre-aggregate sizes into first-level buckets, so each source joins its target with a few thousand rows at most."""
    low_bits = _HASH_BITS - _HISTOGRAM_BITS[0]
    truncated_hash = shiftleft(shiftright("draw", low_bits), low_bits).alias("draw")
    return sizes_df.groupBy("source", truncated_hash).agg(F.sum("size").alias("size"))


def _refine_boundary_buckets(
    sizes_df: DataFrame, bounds_df: DataFrame, prefix_bits: int, next_bits: int
) -> DataFrame:
    """Split each boundary bucket (`prefix`) on more hash bits and keep the sub-bucket that reaches the `wanted` size."""
    renamed_df = sizes_df.withColumnRenamed("source", "origin")
    in_boundary = shiftright("draw", _HASH_BITS - prefix_bits) == col("prefix")
    joined_df = renamed_df.join(
        bounds_df, col("origin").eqNullSafe(col("source")) & in_boundary
    )
    next_prefix = shiftright("draw", _HASH_BITS - next_bits).alias("prefix")
    histogram_df = joined_df.groupBy(*_PLAN_COLUMNS, "wanted", next_prefix).agg(
        F.sum("size").alias("bucket_size")
    )
    cumulative_size = F.sum("bucket_size").over(
        Window.partitionBy(*_PLAN_COLUMNS).orderBy("prefix")
    )
    remaining_df = histogram_df.withColumn(
        "wanted", col("wanted") - (cumulative_size - col("bucket_size"))
    )
    boundary = F.min(struct("prefix", "wanted", "bucket_size")).alias("boundary")
    return (
        remaining_df.filter("wanted <= bucket_size")
        .groupBy(*_PLAN_COLUMNS)
        .agg(boundary)
        .select(*_PLAN_COLUMNS, "boundary.*")
    )


def plan_mix(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_passes: float = 3.0,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    keep_in: Scratch | None = None,
) -> DataFrame:
    """Build a sampling plan with one row per budget and source.

    Each row has `source_rows`, `source_size`, `target`, the number of full `passes` and the hash `threshold` of the
    final partial pass.

    `size` is a row's word or token count, and a budget is a fraction of the total size. Targets are capped at
    `max_passes` times the source size, and the sampled size is within half a document of the target. Null is treated
    as a regular source. Null or negative sizes and weights count as zero. Rows that share an id, including null, are
    all counted and are sampled together.

    The corpus is scanned once. The number of sources should be modest, because each budget is allocated in a single
    task. The plan is materialized in `keep_in` if given, and permanently otherwise.
    """
    clamped_size = greatest(size.cast("long"), lit(0))
    columns = {
        "source": col(source_column),
        "size": clamped_size,
        "draw": _sampling_hash(id_column, seed),
    }
    with Scratch(docs.sparkSession, "mix") as scratch:
        sizes_df = scratch.keep(
            docs.select(*(value.alias(name) for name, value in columns.items()))
        )
        partial_pass_size = least(
            col("target") - col("passes") * col("source_size"), col("source_size")
        )
        targets_df = _allocate_budgets(sizes_df, weights, budgets, max_passes)
        bounds_df = targets_df.select(
            *_PLAN_COLUMNS,
            partial_pass_size.alias("wanted"),
            lit(0).cast("long").alias("prefix")
        )
        for prefix_bits, next_bits in zip(
            (0, *_HISTOGRAM_BITS), _HISTOGRAM_BITS, strict=False
        ):
            bounds_df = _refine_boundary_buckets(
                sizes_df if prefix_bits else _build_coarse_histogram(sizes_df),
                scratch.keep(bounds_df),
                prefix_bits,
                next_bits,
            )
        round_up = (2 * col("wanted") > col("bucket_size")).cast("long")
        threshold = (col("prefix") + round_up).alias("threshold")
        return materialize(
            bounds_df.select(*_PLAN_COLUMNS, threshold, lit(seed).alias("seed")),
            "mix-plan",
            keep_in,
        )


def assign_copies(
    docs: DataFrame,
    plan: DataFrame,
    budget: float = 1.0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Annotate each row with its source's `source_size` and `target`, and its number of `copies` in the mix.

    Rows whose source is missing from the plan get zero copies.
    """
    joined_df, plan_column = _join_plan(docs, plan, budget, id_column, source_column)
    plan_fields = {name: col(plan_column)[name] for name in ("source_size", "target")}
    return joined_df.withColumns(
        {**plan_fields, "copies": _copy_count(col(plan_column), id_column)}
    ).drop(plan_column)


def mix_sources(
    docs: DataFrame,
    plan: DataFrame,
    budget: float = 1.0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Apply the plan, emitting each row unchanged once per copy (see `assign_copies`)."""
    joined_df, plan_column = _join_plan(docs, plan, budget, id_column, source_column)
    repeats = explode(
        array_repeat(lit(True), _copy_count(col(plan_column), id_column).cast("int"))
    )
    return joined_df.withColumn(plan_column, repeats).drop(plan_column)


def _join_plan(
    docs: DataFrame, plan: DataFrame, budget: float, id_column: str, source_column: str
) -> tuple[DataFrame, str]:
    """Join each document to its source's plan row. Return the result and the name of the added struct column.

    The plan is materialized, so Spark broadcasts it if it is small enough. Otherwise, large sources are shuffled by id
    to avoid skew.
    """
    plan_column = temp_column_name()
    budget_plan_df = plan.filter(col("budget") == budget)
    return (
        skew_lookup_join(
            docs,
            col(source_column),
            col(id_column),
            budget_plan_df,
            "source",
            "source_rows",
            plan_column,
        ),
        plan_column,
    )


def _copy_count(source_plan: Column, id_column: str) -> Column:
    in_partial_pass = (
        _sampling_hash(id_column, source_plan["seed"]) < source_plan["threshold"]
    )
    return coalesce(source_plan["passes"] + in_partial_pass.cast("long"), lit(0))
