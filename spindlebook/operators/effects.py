"""Ridge regression of a value on two crossed factors, solved with the conjugate gradient method.

Per group, the effects a and b minimise sum((value - a - b)^2) + sum(a^2) + sum(b^2). Given the first factor's effects,
each effect of the second is the sum of its cells' residuals divided by its cell count plus one. Substituting this
into the normal equations gives a positive definite system in the first factor alone (the Schur complement), which
takes half the iterations of the full system. The diagonal preconditioner is each level's cell count plus one.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from spindlebook.operators.groups import Groups
from spindlebook.operators.joins import lookup_join
from spindlebook.storage import IterationCheckpointer, materialize

# Convergence threshold for the squared residual norm, weighted by the preconditioner.
TOLERANCE = 1e-22
FIRST_LEVEL = ["group", "first"]
SECOND_LEVEL = ["group", "second"]


def two_way_effects(
    cells: Groups, first_col: str, second_col: str, value_col: str
) -> Groups:
    """Add `first_effect` and `second_effect` to `cells`, which has one row per pair of non-null factor levels.

    Groups that fit in one task are solved locally; larger groups take a few Spark jobs per iteration. Pass the
    lower-cardinality factor first, since only its levels are kept as state between iterations.
    """
    regular_df, hot_df = cells.split()
    result_df = _solve_local(regular_df, cells.keys, first_col, second_col, value_col)
    if hot_df is not None:
        result_df = result_df.unionByName(
            _solve_distributed(hot_df, cells.keys, first_col, second_col, value_col)
        )
    return cells.with_rows(result_df)


def _solve_local(
    cells: DataFrame,
    keys: Sequence[str],
    first_col: str,
    second_col: str,
    value_col: str,
) -> DataFrame:
    def solve_group(group: pa.Table) -> pa.Table:
        a, b = (
            group[name].combine_chunks().dictionary_encode().indices.to_numpy()
            for name in (first_col, second_col)
        )
        values = group[value_col].to_numpy()
        diagonal = np.bincount(a) + 1.0
        second_weights = np.bincount(b) + 1.0

        def fit_second_effects(cell_values: np.ndarray) -> np.ndarray:
            return (np.bincount(b, cell_values) / second_weights)[b]

        residual = np.bincount(a, values - fit_second_effects(values))
        effect = np.zeros_like(residual)
        direction = residual / diagonal
        error = residual @ direction
        while error > TOLERANCE:
            product = diagonal * direction - np.bincount(
                a, fit_second_effects(direction[a])
            )
            alpha = error / (direction @ product)
            effect = effect + alpha * direction
            residual = residual - alpha * product
            error, prev_error = residual @ (residual / diagonal), error
            direction = residual / diagonal + error / prev_error * direction
        group = group.append_column("first_effect", [effect[a]])
        return group.append_column(
            "second_effect", [fit_second_effects(values - effect[a])]
        )

    effect_fields = [
        StructField(name, DoubleType()) for name in ("first_effect", "second_effect")
    ]
    return cells.groupBy(*keys).applyInArrow(
        solve_group, StructType([*cells.schema, *effect_fields])
    )


def _solve_distributed(
    cells: DataFrame,
    keys: Sequence[str],
    first_col: str,
    second_col: str,
    value_col: str,
) -> DataFrame:
    # Wrap the keys in a struct to make the joins null-safe.
    packed_df = cells.select(
        F.struct("*"), F.struct(*keys), first_col, second_col, value_col
    )
    cells = materialize(packed_df.toDF("row", "group", "first", "second", "value"))
    fitted = lookup_join(cells, _first_effects(cells), FIRST_LEVEL)
    residuals = fitted.withColumn("value", F.col("value") - F.col("first_effect"))
    return lookup_join(fitted, _second_effects(residuals), SECOND_LEVEL).select(
        "row.*", "first_effect", "second_effect"
    )


def _second_effects(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*SECOND_LEVEL).agg(
        (F.sum("value") / (F.count("*") + 1)).alias("second_effect")
    )


def _first_effects(cells: DataFrame) -> DataFrame:
    """Run the conjugate gradient iteration of `_solve_local` on a DataFrame with one row per level.

    The iteration is rearranged to compute both inner products in one pass and write one table per step (Chronopoulos
    and Gear, "s-step Iterative Methods for Symmetric Linear Systems", 1989). Once a group has converged, `open` is
    false for its levels and its cells drop out of the joins.
    """
    residual = F.col("residual")
    scaled = F.col("residual") / F.col("diagonal")
    zero = F.lit(0.0)
    state_cols = ["effect", "direction", "product", "earlier_error", "earlier_stride"]
    pairs = cells.select("group", "first", "second")
    cell_residual = F.col("value") - F.col("second_effect")
    initial_df = (
        lookup_join(cells, _second_effects(cells), SECOND_LEVEL)
        .groupBy(*FIRST_LEVEL)
        .agg(
            (F.count("*") + 1.0).alias("diagonal"),
            F.sum(cell_residual).alias("residual"),
        )
        .withColumns({"open": F.lit(True), **dict.fromkeys(state_cols, zero)})
    )

    def with_matvec(levels: DataFrame) -> DataFrame:
        """Add `image`, the system matrix times the scaled residual: the residual minus the second factor's term."""
        scaled_df = lookup_join(
            pairs,
            levels.where("open").select(*FIRST_LEVEL, scaled.alias("value")),
            FIRST_LEVEL,
        )
        second_effects_df = lookup_join(pairs, _second_effects(scaled_df), SECOND_LEVEL)
        cross_terms = second_effects_df.select(
            *FIRST_LEVEL, (-F.col("second_effect")).alias("image")
        )
        terms = levels.withColumn("image", residual).unionByName(
            cross_terms, allowMissingColumns=True
        )
        state_aggs = [
            F.max(name).alias(name)
            for name in ("open", "diagonal", "residual", *state_cols)
        ]
        return terms.groupBy(*FIRST_LEVEL).agg(
            F.sum("image").alias("image"), *state_aggs
        )

    def compute_inner_products(levels: DataFrame) -> DataFrame:
        sums = [
            F.sum(residual * scaled).alias("error"),
            F.sum(F.col("image") * scaled).alias("curvature"),
        ]
        return levels.groupBy("group").agg(*sums)

    error = F.col("error")
    # Spark orders NaN above every number, so a group with a NaN error would otherwise iterate forever.
    is_active = (error > TOLERANCE) & ~F.isnan(error)
    beta = F.coalesce(F.try_divide(error, "earlier_error"), zero)
    correction = F.coalesce(F.try_divide(beta * error, "earlier_stride"), zero)
    alpha = F.when(is_active, error / (F.col("curvature") - correction)).otherwise(0.0)
    direction = scaled + beta * F.col("direction")
    product = F.col("image") + beta * F.col("product")
    updates = dict(
        zip(
            state_cols,
            [F.col("effect") + alpha * direction, direction, product, error, alpha],
            strict=True,
        )
    )
    updates |= {"residual": residual - alpha * product, "open": is_active}

    checkpointer = IterationCheckpointer()
    levels = checkpointer.advance(with_matvec(initial_df))
    while not levels.where("open").isEmpty():
        updated_df = lookup_join(
            levels, compute_inner_products(levels), ["group"]
        ).withColumns(updates)
        levels = checkpointer.advance(
            with_matvec(updated_df.select(*initial_df.columns))
        )
    return levels.select(*FIRST_LEVEL, F.col("effect").alias("first_effect"))
