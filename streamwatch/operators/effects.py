"""Estimate additive effects of categorical factors on an outcome with ridge regression.

The model is outcome = overall mean + one effect per factor. The effects minimise the squared error
plus an L2 term weighted by ``penalty``, and each factor's effects average zero over the rows.

One high-cardinality factor, ``wide``, may have as many levels as there are rows. Its block of the
normal equations is diagonal, so it is eliminated on the executors. The reduced system has one
unknown per level of the ``narrow`` factors and is solved by matrix-free conjugate gradient. Each
iteration scans the materialized cells (one aggregate per combination of levels) once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, lit, struct

from streamwatch.operators.joins import join_null_safe
from streamwatch.workspace import materialize

_TOLERANCE = 1e-12


def fit_additive_effects(
    df: DataFrame, outcome: Column, wide: str, narrow: Sequence[str], penalty: float
) -> DataFrame:
    """Fit the model and return ``size``, ``raw`` and ``adjusted`` per ``factor`` and ``level``.

    Levels are strings, and null counts as a level. ``raw`` is the level's mean outcome;
    ``adjusted`` is the overall mean plus the level's effect.
    """
    by_wide = materialize(
        df.groupBy(wide, *narrow)
        .agg(count("*").alias("size"), F.sum(outcome).cast("double").alias("total"))
        .groupBy(wide)
        .agg(collect_list(struct(*narrow, "size", "total")).alias("cells")),
        "effect-cells",
    )
    cells = by_wide.select(wide, inline("cells"))
    unpivoted = cells.unpivot(["size", "total"], list(narrow), "factor", "level")
    levels = (
        unpivoted.groupBy("factor", "level")
        .agg(*_build_sum_aggregates())
        .toArrow()
        .sort_by("factor")
    )
    system = _ReducedSystem(by_wide.select("cells"), levels, penalty)
    effects, multiplier = system.solve() if len(levels) else (np.zeros(0), 0.0)
    narrow_levels = df.sparkSession.createDataFrame(
        levels.append_column("effect", [effects])
    )

    size, residual = col("size"), col("left")
    cells = cells.withColumn("left", col("total") - size * (system.mean + multiplier))
    for factor in narrow:
        factor_effects = narrow_levels.filter(col("factor") == factor).select(
            "level", "effect"
        )
        cells = join_null_safe(cells, factor_effects.toDF(factor, "effect"), [factor])
        cells = cells.withColumn("left", residual - size * col("effect")).drop("effect")
    wide_levels = cells.groupBy(
        lit(wide).alias("factor"), col(wide).alias("level")
    ).agg(
        *_build_sum_aggregates(),
        (F.sum(residual) / (F.sum(size) + penalty)).alias("effect"),
    )
    return wide_levels.unionByName(narrow_levels).select(
        "factor",
        "level",
        "size",
        (col("total") / size).alias("raw"),
        (col("effect") + system.mean).alias("adjusted"),
    )


def _build_sum_aggregates() -> list[Column]:
    return [F.sum("size").alias("size"), F.sum("total").alias("total")]


@dataclass(frozen=True)
class _ReducedSystem:
    """Normal equations for the narrow ``levels``, which must be sorted by factor."""

    by_wide: DataFrame
    levels: pa.Table
    penalty: float

    @property
    def mean(self) -> float:
        """The mean outcome of all rows."""
        return float(np.sum(self.levels["total"]) / max(np.sum(self.levels["size"]), 1))

    def solve(self) -> tuple[np.ndarray, float]:
        """Return the narrow effects and the Lagrange multiplier that centres the wide effects."""
        sizes = self.levels["size"].to_numpy().astype(float)
        factor_ids = np.unique(self.levels["factor"].to_numpy(), return_inverse=True)[1]
        intercept = (factor_ids == 0).astype(float)
        targets = self._unexplained(-self.mean * intercept, with_outcomes=True)
        absorbed = sizes - self._unexplained(intercept)

        def compute_multiplier(effects: np.ndarray) -> float:
            return float(
                -(targets @ intercept + absorbed @ effects) / (absorbed @ intercept)
            )

        def matvec(effects: np.ndarray) -> np.ndarray:
            constraint_term = absorbed * (absorbed @ effects) / (absorbed @ intercept)
            return self._unexplained(effects) + constraint_term + self.penalty * effects

        def project(residuals: np.ndarray) -> np.ndarray:
            shrinkage = sizes / (sizes + self.penalty)
            offsets = np.bincount(factor_ids, shrinkage * residuals) / np.bincount(
                factor_ids, shrinkage * sizes
            )
            return residuals - sizes * offsets[factor_ids]

        rhs = targets + absorbed * compute_multiplier(np.zeros(len(sizes)))
        effects = _solve_conjugate_gradient(matvec, rhs, sizes + self.penalty, project)
        return effects, compute_multiplier(effects)

    def _unexplained(
        self, effects: np.ndarray, with_outcomes: bool = False
    ) -> np.ndarray:
        """Regress the rows' summed effects on the wide factor; sum residuals per narrow level."""
        factor_names, offsets = np.unique(
            self.levels["factor"].to_numpy(), return_index=True
        )
        levels_by_factor = {
            name: (offset, self.levels["level"][offset:end].combine_chunks())
            for name, offset, end in zip(
                factor_names, offsets, [*offsets[1:], len(effects)]
            )
        }
        penalty = self.penalty

        def sum_residuals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(effects))
            for batch in batches:
                wide_ids = pc.list_parent_indices(batch["cells"]).to_numpy()
                get_field = batch["cells"].flatten().field
                level_indices = [
                    offset + pc.index_in(get_field(name), levels).to_numpy()
                    for name, (offset, levels) in levels_by_factor.items()
                ]
                sizes = get_field("size").to_numpy()
                values = sizes * sum(effects[indices] for indices in level_indices)
                values += with_outcomes * get_field("total").to_numpy()
                fitted = np.bincount(wide_ids, values) / (
                    np.bincount(wide_ids, sizes) + penalty
                )
                for indices in level_indices:
                    sums += np.bincount(
                        indices, values - sizes * fitted[wide_ids], len(sums)
                    )
            yield pa.record_batch({"place": np.arange(len(sums)), "value": sums})

        partial_sums = self.by_wide.mapInArrow(
            sum_residuals, "place bigint, value double"
        )
        return (
            partial_sums.groupBy("place")
            .sum("value")
            .toArrow()
            .sort_by("place")[1]
            .to_numpy()
        )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    project: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradient with a diagonal preconditioner.

    ``project`` projects a residual onto the constraints.
    """
    solution = np.zeros(len(diagonal))
    direction = np.zeros(len(diagonal))
    residuals, prev_norm_sq = project(rhs), 1.0
    while np.abs(preconditioned := residuals / diagonal).max() > _TOLERANCE:
        norm_sq = residuals @ preconditioned
        direction = preconditioned + norm_sq / prev_norm_sq * direction
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution += step_size * direction
        residuals = project(residuals - step_size * product)
        prev_norm_sq = norm_sq
    return solution
