"""Price level of each province, controlling for differences in the mix of cars listed there.

Log price is modelled as a market effect plus a province effect b, with an L2 penalty of b squared per
province. Eliminating the market effects leaves one equation per province:

    (listings + 1) * b - sum over its listings of their market's mean b = excess,

where `excess` is the sum of the province's log price residuals from their market means.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    exp,
    expr,
    log,
    struct,
)

from forecourt.operators.skew import skew_safe_join
from forecourt.schemas import MARKET_KEYS
from forecourt.sources.literals import create_literal_df
from forecourt.workspace import materialize

# Up to this many provinces, the system fits in a 32 MB dense matrix. Larger systems are solved iteratively.
MAX_DENSE_LOCATIONS = 2_000
_MARKET_BATCH_SIZE = 2_000
_TOLERANCE = 1e-12
MAX_ITERATIONS = 500


class NoConvergenceError(ArithmeticError):
    """The solver broke down numerically or reached its iteration limit without converging."""


def fit_location_levels(
    cars: DataFrame,
    most_dense: int = MAX_DENSE_LOCATIONS,
    most_steps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return the `listings` count and `price_level` of each province. The product of the levels is 1."""
    cells = materialize(
        cars.groupBy(struct(*MARKET_KEYS).alias("market"), "location").agg(
            count("*").alias("cars"), F.sum(log("price")).alias("log_prices")
        )
    )
    locations = cells.groupBy("location").agg(F.sum("cars").alias("listings"))
    location_rows = locations.take(most_dense + 1)
    if len(location_rows) > most_dense:
        return _solve_conjugate_gradient(cells, locations, most_steps)
    effects = _solve_densely(cells, [row.location for row in location_rows])
    levels = ((*row, np.exp(effect)) for row, effect in zip(location_rows, effects))
    return create_literal_df(
        cars.sparkSession,
        levels,
        "location string, listings bigint, price_level double",
    )


def _solve_densely(cells: DataFrame, location_names: list[str]) -> np.ndarray:
    """Sum per-partition augmented matrices and solve on the driver. The last column is the right-hand side."""
    n_locations = len(location_names)

    def accumulate_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        equations = np.zeros((n_locations, n_locations + 1))
        for batch in (
            b.slice(offset, _MARKET_BATCH_SIZE)
            for b in batches
            for offset in range(0, len(b), _MARKET_BATCH_SIZE)
        ):
            market_idx = np.repeat(
                np.arange(batch.num_rows), batch["cells"].value_lengths().to_numpy()
            )
            location_idx, counts, log_price_sums = (
                field.to_numpy() for field in batch["cells"].flatten().flatten()
            )
            count_matrix = np.zeros((batch.num_rows, n_locations))
            count_matrix[market_idx, location_idx] = counts
            market_sizes = count_matrix.sum(axis=1)
            market_means = np.bincount(market_idx, log_price_sums) / market_sizes
            equations[:, :n_locations] += (
                np.diag(count_matrix.sum(axis=0))
                - (count_matrix.T / market_sizes) @ count_matrix
            )
            equations[:, n_locations] += np.bincount(
                location_idx,
                log_price_sums - counts * market_means[market_idx],
                n_locations,
            )
        nonzero_idx = np.flatnonzero(equations)
        yield pa.record_batch(
            {"slot": nonzero_idx, "term": equations.flat[nonzero_idx]}
        )

    indexed_locations = create_literal_df(
        cells.sparkSession, enumerate(location_names), "index int, location string"
    )
    terms = (
        cells.join(broadcast(indexed_locations), "location")
        .groupBy("market")
        .agg(collect_list(struct("index", "cars", "log_prices")).alias("cells"))
        .select("cells")
        .mapInArrow(accumulate_equations, "slot bigint, term double")
        .groupBy("slot")
        .agg(F.sum("term").alias("term"))
        .toArrow()
    )
    system = np.eye(n_locations, n_locations + 1)
    system.flat[terms["slot"].to_numpy()] += terms["term"].to_numpy()
    effects = np.linalg.solve(system[:, :n_locations], system[:, n_locations])
    # The effects should sum to 0. Rounding error in large sums appears as a constant offset, so re-centre them.
    return effects - effects.sum() / max(n_locations, 1)


def _sum_market_residuals(cells: DataFrame, total_col: str) -> DataFrame:
    """Sum the residuals of `total_col` from the market means for each province, as `excess`."""
    market_means = cells.groupBy("market").agg(
        expr(f"sum({total_col}) / sum(cars) AS mean")
    )
    with_means = skew_safe_join(cells, market_means, ["market"], "inner")
    return with_means.groupBy("location").agg(
        expr(f"sum({total_col} - cars * mean) AS excess")
    )


def _solve_conjugate_gradient(
    cells: DataFrame, locations: DataFrame, most_steps: int
) -> DataFrame:
    """Solve by preconditioned conjugate gradient, storing each vector as a column of one per-province DataFrame.

    Each iteration costs one write and one aggregation. The next error is quadratic in the step size, so it needs no extra pass.
    """
    preconditioned = "residual / (listings + 1)"
    matvec = "(direction + excess)"
    terms = (
        f"residual * {preconditioned}",
        f"direction * {matvec}",
        f"{matvec} * {preconditioned}",
        f"{matvec} * {matvec} / (listings + 1)",
    )
    initial_state = locations.join(
        _sum_market_residuals(cells, "log_prices"), "location"
    )
    state = materialize(
        initial_state.withColumnRenamed("excess", "residual").selectExpr(
            "*", "0D AS effect", f"{preconditioned} AS direction"
        )
    )
    error_threshold = None
    for _ in range(most_steps):
        weighted_directions = skew_safe_join(
            cells, state, ["location"], "inner"
        ).withColumn("push", expr("cars * direction"))
        state = materialize(
            state.join(_sum_market_residuals(weighted_directions, "push"), "location")
        )
        error, curvature, linear, quadratic = state.selectExpr(
            *(f"sum({term})" for term in terms)
        ).first()
        error_threshold = error_threshold or max(error, 1) * _TOLERANCE**2
        if error <= error_threshold:
            mean_effect = state.agg(avg("effect")).scalar()
            return state.select(
                "location",
                "listings",
                exp(col("effect") - mean_effect).alias("price_level"),
            )
        if not curvature > 0:
            break
        step_size = error / curvature
        beta = (
            max(0.0, error - 2 * step_size * linear + step_size**2 * quadratic) / error
        )
        effect_update = {"effect": col("effect") + step_size * col("direction")}
        state = state.withColumns(
            effect_update | {"residual": col("residual") - step_size * expr(matvec)}
        ).drop("excess")
        state = state.withColumn(
            "direction", expr(preconditioned) + beta * col("direction")
        )
    raise NoConvergenceError(
        f"The price levels did not settle within {most_steps} steps."
    )
