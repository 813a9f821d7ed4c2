"""Shared KPI formulas.

Measures are computed from sums, never from other ratios, so they are valid at any grain. An empty
sum is treated as zero, and division by zero returns null. The governed views are the exception:
they propagate nulls and report a zero margin on zero revenue (`governed_margin_pct`).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.functions.amounts import (
    ColumnOrName,
    to_column,
    null_safe_subtract,
    ratio_exceeds,
    coalesce_zero,
    safe_divide,
    divide_or_zero,
)
from closebook.settings import Thresholds

RED, AMBER, GREEN = -1, 0, 1
BRIDGE_EFFECT_COLUMNS = ("rate_effect", "volume_effect", "mix_effect")

# Net revenue of an invoice line. Returns are stored as negative amounts; the result is null if any component is null.
NET_AMOUNT = "(gross_amount + return_amount + adjustment_amount)"
HAS_NULL_AMOUNT = (
    "(gross_amount IS NULL OR return_amount IS NULL OR adjustment_amount IS NULL)"
)

# Additive measures, mapped to their row-level SQL expressions on the fact table.
REVENUE_MEASURES = {
    "gross_revenue": "gross_amount",
    "returns": "return_amount",
    "adjustments": "adjustment_amount",
    "net_revenue": NET_AMOUNT,
    "cogs": "cogs",
    "units_sold": "quantity",
    "line_count": "1",
}
EXPENSE_MEASURES = {"actual": "actual_amount", "budget": "budget_amount"}


def governed_margin_pct() -> Column:
    return divide_or_zero(F.expr("net_revenue - cogs"), "net_revenue")


def margin_pct(
    net: ColumnOrName = "net_revenue", cogs: ColumnOrName = "cogs"
) -> Column:
    return safe_divide(null_safe_subtract(net, cogs), net)


def margin_columns() -> dict[str, Column]:
    """Derive gross_profit and gross_margin_pct from the net_revenue and cogs columns."""
    return {
        "gross_profit": null_safe_subtract("net_revenue", "cogs"),
        "gross_margin_pct": margin_pct(),
    }


def growth(
    current: ColumnOrName = "net_revenue", prior: ColumnOrName = "net_revenue_py"
) -> Column:
    return safe_divide(coalesce_zero(current) - to_column(prior), prior)


def trend_status(
    thresholds: Thresholds,
    current: ColumnOrName = "net_revenue",
    prior: ColumnOrName = "net_revenue_py",
) -> Column:
    """Return red if revenue fell by more than the threshold, amber for a smaller drop or no prior year, else green."""
    decline = null_safe_subtract(prior, current)
    return (
        F.when(ratio_exceeds(decline, prior, thresholds.revenue_drop), RED)
        .when(
            (coalesce_zero(prior) == 0) | ratio_exceeds(decline, prior, Decimal(0)),
            AMBER,
        )
        .otherwise(GREEN)
    )


def variance_columns() -> dict[str, Column]:
    """Derive variance and variance_pct from the actual and budget columns. Positive means over budget."""
    variance = null_safe_subtract("actual", "budget")
    return {"variance": variance, "variance_pct": safe_divide(variance, "budget")}


def over_budget(threshold: Decimal) -> Column:
    return ratio_exceeds(null_safe_subtract("actual", "budget"), "budget", threshold)


def budget_status(thresholds: Thresholds) -> Column:
    """Return red or amber above the variance thresholds, else green. Unbudgeted spend has no percentage and is green."""
    is_red = over_budget(thresholds.opex_red)
    is_amber = over_budget(thresholds.opex_amber)
    return F.when(is_red, RED).when(is_amber, AMBER).otherwise(GREEN)


def unit_price(
    net: ColumnOrName = "net_revenue", units: ColumnOrName = "units_sold"
) -> Column:
    return divide_or_zero(net, units)


def bridge_columns(
    net: ColumnOrName,
    units: ColumnOrName,
    prior_net: ColumnOrName,
    prior_units: ColumnOrName,
) -> dict[str, Column]:
    """Decompose a revenue change into rate, volume and mix effects, using the prior period as the baseline.

    Rate is the price change times prior units, and volume is the unit change times the prior price. Mix is the
    residual, so the three always sum to the total change, and revenue with no prior period is attributed to mix.
    """
    prior_price = coalesce_zero(unit_price(prior_net, prior_units))
    prior_units = coalesce_zero(prior_units)
    rate = (unit_price(net, units) - prior_price) * prior_units
    volume = (to_column(units) - prior_units) * prior_price
    mix = (to_column(net) - coalesce_zero(prior_net)).cast("double") - rate - volume
    return dict(zip(BRIDGE_EFFECT_COLUMNS, (rate, volume, mix), strict=True))


def sum_bridge_effects() -> list[Column]:
    return [F.sum(effect).alias(effect) for effect in BRIDGE_EFFECT_COLUMNS]


def sum_unexplained_change(change: Column) -> Column:
    """Sum the residual change over governed bridge rows whose effects are null due to missing units or revenue."""
    residual = (
        coalesce_zero(change)
        - coalesce_zero("rate_effect")
        - coalesce_zero("volume_effect")
    )
    return coalesce_zero(F.sum(F.when(F.col("mix_effect").isNull(), residual)))
