"""Ridge regression on two categorical columns of arbitrary cardinality.

MLlib keeps all coefficients in one vector on one machine. Here they are stored as DataFrame rows,
and each solver iteration takes two joins.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.frames import union_all
from feedlake.operators.joins import lookup
from feedlake.scratch import materialize

STEPS_PER_CYCLE = 7
# Relative to the largest effect, a residual this small is floating-point error and won't shrink further.
NOISE_FLOOR = 1e-12


def fit_member_effects(
    observations: DataFrame, penalty: float, tolerance: float = 1e-6
) -> DataFrame:
    """Model each ``value`` as the sum of a ``member`` effect and a ``group`` effect.

    Minimises the sum of squared errors plus ``penalty`` times the sum of squared effects. Returns each
    ``member`` with its number of ``observations`` and its ``effect``, accurate to ``tolerance``.

    Member effects have a closed form given the group effects, which leaves a linear system in the
    groups alone. It is solved by Chebyshev iteration, which matches the worst-case convergence of
    conjugate gradients but needs no global aggregations, so a whole cycle of steps runs as one query.
    """
    if penalty <= 0:
        raise ValueError("without a positive penalty the effects are not determined")
    cells = observations.groupBy("member", "group").agg(
        F.count("*").alias("n"), F.sum("value").alias("total")
    )
    member_totals = cells.groupBy("member").agg(
        F.sum("n").alias("member_n"), F.sum("total").alias("member_total")
    )
    cell_weight = F.col("n") / (F.col("member_n") + penalty)
    cells = materialize(
        lookup(cells, member_totals, ["member"]).withColumn("share", cell_weight),
        "ridge",
    )

    group_contribution = F.sum(F.col("n") * F.col("effect"))
    return (
        lookup(cells, _solve_group_effects(cells, penalty, tolerance), ["group"])
        .groupBy("member")
        .agg(
            F.sum("n").alias("observations"),
            ((F.sum("total") - group_contribution) / (F.sum("n") + penalty)).alias(
                "effect"
            ),
        )
    )


def _solve_group_effects(
    cells: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve ``effect = base + M effect``, where M propagates effects from groups to members and back."""
    weight = F.sum("n") + penalty
    groups = cells.groupBy("group").agg(
        weight.alias("weight"),
        (F.sum(F.col("total") - F.col("share") * F.col("member_total")) / weight).alias(
            "base"
        ),
        (F.sum(F.col("share") * F.col("member_n")) / weight).alias("row_sum"),
    )
    # Add a self-loop per group to carry its effect and constants through each iteration.
    edges = union_all(
        [
            cells.select("group", "member", "n", "share"),
            groups.withColumns({"own_group": F.col("group"), "share": F.lit(1.0)}),
        ]
    )
    edges = materialize(edges, "ridge")
    # M is non-negative, so its maximum row sum bounds its eigenvalues.
    contraction = edges.agg(F.max("row_sum")).first()[0] or 0.0

    effects = edges.filter(F.col("own_group").isNotNull()).select(
        "group", F.col("base").alias("effect")
    )
    while True:
        for step_size in _chebyshev_step_sizes(contraction):
            effects = _update_effects(edges, effects, step_size)
        effects = materialize(effects, "ridge")
        max_residual, max_effect = (
            effects.agg(F.max(F.abs("residual")), F.max(F.abs("effect")))
            .fillna(0.0)
            .first()
        )
        if not math.isfinite(max_residual):
            raise ValueError("the values must be finite")
        if max_residual <= max(tolerance * (1 - contraction), max_effect * NOISE_FLOOR):
            return effects.select("group", "effect")


def _chebyshev_step_sizes(contraction: float) -> list[float]:
    """Return the reciprocals of the Chebyshev nodes on [1 - contraction, 1], where the eigenvalues of I - M lie."""
    angles = [
        math.pi * (2 * step + 1) / (2 * STEPS_PER_CYCLE)
        for step in range(STEPS_PER_CYCLE)
    ]
    return [1 / (1 - contraction * (1 + math.cos(angle)) / 2) for angle in angles]


def _update_effects(
    edges: DataFrame, effects: DataFrame, step_size: float
) -> DataFrame:
    propagated_df = (
        lookup(edges, effects, ["group"])
        .groupBy("member", "own_group")
        .agg(F.sum(F.col("share") * F.col("effect")).alias("passed"))
    )
    effect = F.max(F.when(F.col("own_group").isNotNull(), F.col("passed")))
    residual = (
        F.max("base") + F.sum(F.col("n") * F.col("passed")) / F.max("weight") - effect
    )
    return (
        lookup(edges, propagated_df, ["member", "own_group"])
        .groupBy("group")
        .agg(
            (effect + step_size * residual).alias("effect"), residual.alias("residual")
        )
    )
