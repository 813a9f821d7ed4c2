"""Resolve reorganized cost centers to their final successors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from closebook.operators.joins import lookup_join
from closebook.sources.folders import materialize

JUMPS_PER_PASS = 3


def resolve_final_successors(cost_centers: DataFrame) -> DataFrame:
    """Return cost_center_id, final_id and hops for each cost center whose successor chain terminates.

    A chain terminates at a cost center without a known successor. Cost centers that have no known
    successor themselves, and those in or leading into a cycle, are omitted.

    Uses pointer jumping: each cost center points further down its chain and repeatedly replaces its
    pointer with its target's. The distance covered multiplies with each pass, so the number of passes is
    logarithmic in the length of the longest chain. If a pass resolves nothing new, only cycles remain.
    """
    edges = cost_centers.filter("successor_id IS NOT NULL").select(
        "cost_center_id", "successor_id"
    )
    edges = lookup_join(
        edges,
        cost_centers.selectExpr("cost_center_id AS successor_id"),
        ["successor_id"],
        "left_semi",
    )
    pointers = edges.selectExpr(
        "cost_center_id", "successor_id AS final_id", "1L AS hops", "false AS arrived"
    )
    unresolved_count = None
    while True:
        pointers = materialize(_jump_pointers(pointers))
        previous_count = unresolved_count
        unresolved_count = pointers.filter("NOT arrived").count()
        if unresolved_count in (0, previous_count):
            return pointers.filter("arrived").drop("arrived")


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    next_pointers = pointers.selectExpr(
        "cost_center_id AS final_id",
        "final_id AS next_id",
        "hops AS next_hops",
        "arrived AS next_arrived",
    )
    for _ in range(JUMPS_PER_PASS):
        pointers = lookup_join(
            pointers, next_pointers, ["final_id"], "left"
        ).selectExpr(
            "cost_center_id",
            "coalesce(next_id, final_id) AS final_id",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_arrived, true) AS arrived",
        )
    return pointers
