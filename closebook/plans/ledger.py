"""Reconciliation of reported revenue to the general ledger (GL).

Reports use the invoice date, while the ledger uses the accounting date, which may be several business days later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.functions.amounts import (
    deviation_exceeds,
    null_safe_subtract,
    safe_divide,
    sum_measures,
    sum_money_or_zero,
)
from closebook.functions.calendar import date_literal, truncate_to_month
from closebook.functions.frames import union_by_name
from closebook.operators.joins import lookup_join
from closebook.operators.star import (
    join_dimensions,
    reportable_revenue,
    aggregate_revenue,
    revenue_lines,
)
from closebook.sources.warehouse import Source, Warehouse

REVENUE_ACCOUNTS = ("sales", "returns", "adjustments")
# Reasons a transaction's postings and invoice lines differ in a month. The first matching condition takes precedence.
GAP_REASONS = {
    "manual_entries": "transaction_id IS NULL",
    "amount_differences": "invoiced AND posted",
    "posted_other_month": "invoiced AND ever_posted",
    "invoiced_other_month": "posted AND ever_invoiced",
    "never_posted": "invoiced",
    "never_reported": "posted",
}


def get_revenue_postings(warehouse: Warehouse) -> DataFrame:
    return warehouse.table("gl_extract").filter(
        F.col("account").isin(*REVENUE_ACCOUNTS)
    )


def reconcile_ledger(warehouse: Warehouse) -> DataFrame:
    """Compare reported and posted revenue by division and month, and flag whether they agree within the tolerance."""
    settings = warehouse.settings
    keys = ["division", "month"]
    reported = aggregate_revenue(
        warehouse.company_wide(), keys, months=settings.ledger_months
    )
    postings = get_revenue_postings(warehouse).filter(
        settings.ledger_months.contain_day("accounting_date")
    )
    posted = join_dimensions(warehouse, postings, ["dim_division"]).select(
        "division",
        truncate_to_month("accounting_date").alias("month"),
        F.col("amount").alias("gl_net"),
    )
    combined = union_by_name(
        [reported.withColumnRenamed("net_revenue", "reported_net"), posted]
    )
    difference = null_safe_subtract("reported_net", "gl_net")
    totals = combined.groupBy(*keys).agg(
        *sum_measures(["reported_net", "gl_net"], empty_as_zero=True)
    )
    return totals.withColumns(
        {
            "difference": difference,
            "pct_difference": F.abs(safe_divide(difference, "gl_net")),
            "passed": ~deviation_exceeds(
                "reported_net", "gl_net", settings.thresholds.reconciliation
            ),
        }
    )


def gl_cutoff_walk(spark: SparkSession, source: Source) -> DataFrame:
    """Bridge reported revenue to GL revenue for each division and month, broken down by the six `GAP_REASONS`.

    Lines and postings are pre-aggregated by transaction and month to avoid skew in the cross-month window:
    even heavily duplicated IDs and manual entries with a null ID contribute only one row per month.
    """
    warehouse = Warehouse.open(spark, source).company_wide()
    transaction_keys = ["division", "transaction_id"]
    lines = revenue_lines(warehouse).selectExpr(
        *transaction_keys, "month", "coalesce(net_revenue, 0) AS reported_net"
    )
    postings = join_dimensions(
        warehouse, get_revenue_postings(warehouse), ["dim_division"]
    ).selectExpr(
        *transaction_keys,
        "trunc(accounting_date, 'month') AS month",
        "coalesce(amount, 0) AS gl_net",
    )
    ledger_month = F.when(
        warehouse.settings.ledger_months.contain(), F.col("month")
    ).alias("month")
    totals = (
        union_by_name([lines, postings])
        .groupBy(*transaction_keys, ledger_month)
        .agg(*sum_measures(["reported_net", "gl_net"]))
    )
    presence_flags = {
        "invoiced": F.isnotnull("reported_net"),
        "posted": F.isnotnull("gl_net"),
    }
    any_month_flags = {
        f"ever_{name}": F.max(flag).over(Window.partitionBy(*transaction_keys))
        for name, flag in presence_flags.items()
    }
    reason = F.coalesce(
        *(F.when(F.expr(condition), name) for name, condition in GAP_REASONS.items())
    )
    classified = (
        totals.withColumns(presence_flags | any_month_flags)
        .filter("month IS NOT NULL")
        .withColumn("reason", reason)
    )
    difference = null_safe_subtract("gl_net", "reported_net")
    return classified.groupBy("division", "month").agg(
        sum_money_or_zero("reported_net").alias("reported_net"),
        *(
            sum_money_or_zero(difference, F.col("reason") == name).alias(name)
            for name in GAP_REASONS
        ),
        sum_money_or_zero("gl_net").alias("gl_net"),
    )


def gl_line_breaks(spark: SparkSession, source: Source) -> DataFrame:
    """Return transactions that were not posted, not invoiced, posted with a different amount, or posted late.

    Invoices and postings are unioned and aggregated by transaction ID, which matches them without a join.
    Invoices dated before the start of the GL extract are excluded.
    """
    warehouse = Warehouse.open(spark, source)
    settings = warehouse.settings
    invoices = reportable_revenue(warehouse).selectExpr(
        "transaction_id",
        "calendar_date AS invoice_date",
        "coalesce(net_revenue, 0) AS invoice_net",
    )
    postings = get_revenue_postings(warehouse).filter("transaction_id IS NOT NULL")
    postings = postings.selectExpr(
        "transaction_id", "accounting_date", "coalesce(amount, 0) AS gl_amount"
    )
    grouped = union_by_name([invoices, postings]).groupBy("transaction_id")
    transactions = grouped.agg(
        F.min("invoice_date").alias("invoice_date"),
        F.min("accounting_date").alias("posted_date"),
        *sum_measures(["invoice_net", "gl_amount"]),
    )
    predates_extract = F.col("invoice_date") < date_literal(
        settings.ledger_months.first
    )
    with_posting_lag = _with_business_days(
        warehouse, transactions.filter(~predates_extract.eqNullSafe(True))
    )
    break_type = F.expr(
        f"""CASE WHEN posted_date IS NULL THEN 'not_posted'
                 WHEN invoice_date IS NULL THEN 'not_invoiced'
                 WHEN invoice_net <> gl_amount THEN 'amount'
                 WHEN business_days > {settings.thresholds.posting_days} THEN 'late' END AS break_type"""
    )
    return with_posting_lag.select(
        "transaction_id",
        break_type,
        "invoice_date",
        "posted_date",
        "invoice_net",
        "gl_amount",
        "business_days",
    ).filter("break_type IS NOT NULL")


def _with_business_days(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Add the number of business days after invoice_date up to and including posted_date.

    Precomputes the business days remaining after each calendar date, so the result is the difference
    of two lookups. A posting dated after the end of the calendar has zero days remaining.
    """
    # This window is unpartitioned, but its input is only one row per day.
    later_days_window = Window.orderBy(F.desc("calendar_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    calendar = warehouse.table("dim_date").select(
        "calendar_date", F.count_if("is_business_day").over(later_days_window)
    )
    for date_col in ("invoice_date", "posted_date"):
        transactions = lookup_join(
            transactions,
            calendar.toDF(date_col, f"after_{date_col}"),
            [date_col],
            "left",
        )
    business_days = F.expr(
        """CASE WHEN posted_date > invoice_date THEN after_invoice_date - coalesce(after_posted_date, 0)
                WHEN posted_date <= invoice_date THEN 0 END"""
    )
    return transactions.withColumn("business_days", business_days.cast("int"))
