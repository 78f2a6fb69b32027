"""Ridge regression on two categorical factors of arbitrary cardinality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, lit, sqrt

from sellerhouse.operators.joins import spread_join
from sellerhouse.session import new_scratch_path
from sellerhouse.sources.layout import save_lookup
from sellerhouse.sources.parquet import write_measured, write_table

# Maximum number of controls to broadcast. Within it, no level has enough cells to be a hot key.
SMALL_CONTROL_THRESHOLD = 100_000


def estimate_factor_effects(
    cells: DataFrame,
    penalty: float,
    tolerance: float = 1e-10,
    max_iterations: int = 500,
) -> DataFrame:
    """Estimate the ``effect`` of each ``level`` of a factor, adjusting for the factor ``control``.

    ``cells`` is a materialized table with one row per level and control, holding the observation
    count ``n`` and the centred ``total``. The effects of both factors minimise the squared error
    with L2 regularization of strength ``penalty``.

    Eliminating the control effects from the normal equations leaves ``(D - W W') x = b``, where
    ``D`` is diagonal and ``W`` has one entry per cell. The conjugate gradient method solves this in
    a few iterations, even when a very large level would make alternating averages converge slowly.
    Vectors remain DataFrames, and each iteration is one write that also computes its dot products.
    With few controls, ``W`` is partitioned by level once and only the vectors are shuffled.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive, or the effects are not unique")
    scratch_dir = new_scratch_path(cells.sparkSession, "effects")
    has_few_controls = (
        cells.agg(count_distinct("control")).first()[0] <= SMALL_CONTROL_THRESHOLD
    )
    if has_few_controls:
        entries = save_lookup(
            _build_system_entries(cells, penalty), "level", f"{scratch_dir}/links"
        )
    else:
        entries = write_table(
            _build_system_entries(cells, penalty), scratch_dir, "links"
        )
    state = _start(entries, penalty)
    effect = col("effect")
    residual = col("residual")
    direction = col("direction")
    matvec = col("image")
    preconditioner = col("scale")
    error_threshold = None
    for iteration in range(max_iterations):
        # Alternate between two state tables: each iteration reads one and overwrites the other.
        state, dot_products = write_measured(
            _with_matvec_product(state, entries, has_few_controls),
            scratch_dir,
            f"state_{iteration % 2}",
            error=F.sum(residual * residual / preconditioner),
            curvature=F.sum(direction * matvec),
            overlap=F.sum(residual * matvec / preconditioner),
            image_norm=F.sum(matvec * matvec / preconditioner),
        )
        if not dot_products["error"]:
            return state.select("level", "effect")
        error_threshold = error_threshold or dot_products["error"] * tolerance**2
        alpha = dot_products["error"] / dot_products["curvature"]
        next_error = (
            dot_products["error"]
            - 2 * alpha * dot_products["overlap"]
            + alpha**2 * dot_products["image_norm"]
        )
        next_residual = residual - alpha * matvec
        state = state.withColumns(
            {
                "effect": effect + alpha * direction,
                "residual": next_residual,
                "direction": next_residual / preconditioner
                + next_error / dot_products["error"] * direction,
            }
        ).drop("image")
        if next_error <= error_threshold:
            return state.select("level", "effect")
    raise RuntimeError(f"the effects did not settle within {max_iterations} steps")


def _build_system_entries(cells: DataFrame, penalty: float) -> DataFrame:
    """Compute each cell's entry in ``W`` and its contribution to ``b``."""
    control_totals = cells.groupBy("control").agg(
        (F.sum("n") + penalty).alias("mass"), F.sum("total").alias("control_total")
    )
    explained = col("n") * col("control_total") / col("mass")
    return spread_join(cells, control_totals, "control").select(
        "level",
        "control",
        "n",
        (col("n") / sqrt("mass")).alias("weight"),
        (col("total") - explained).alias("target"),
    )


def _start(entries: DataFrame, penalty: float) -> DataFrame:
    """Initialize the solver with zero effects and the diagonal (Jacobi) preconditioner ``scale``."""
    regularized_count = F.sum("n") + penalty
    preconditioner = regularized_count - F.sum(col("weight") ** 2)
    return entries.groupBy("level").agg(
        regularized_count.alias("mass"),
        preconditioner.alias("scale"),
        lit(0.0).alias("effect"),
        F.sum("target").alias("residual"),
        (F.sum("target") / preconditioner).alias("direction"),
    )


def _with_matvec_product(
    state: DataFrame, entries: DataFrame, has_few_controls: bool
) -> DataFrame:
    """Add ``image``, the product of the system matrix and the ``direction`` vector."""
    join = DataFrame.join if has_few_controls else spread_join
    control_sums = (
        join(entries, state.select("level", "direction"), "level")
        .groupBy("control")
        .agg(F.sum(col("weight") * col("direction")).alias("load"))
    )
    coupling_terms = join(
        entries,
        broadcast(control_sums) if has_few_controls else control_sums,
        "control",
    ).select("level", (-col("weight") * col("load")).alias("image"))
    diagonal_terms = state.withColumn("image", col("mass") * col("direction"))
    sums = [
        F.sum(name).alias(name) for name in diagonal_terms.columns if name != "level"
    ]
    return (
        diagonal_terms.unionByName(coupling_terms, allowMissingColumns=True)
        .groupBy("level")
        .agg(*sums)
    )
