"""Base tables for downstream jobs: monthly revenue, conformed invoice lines and the date dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.amounts import cast_money, sum_measures
from closebook.functions.calendar import FiscalCalendar, is_business_day, weekday_name
from closebook.functions.frames import union_by_name
from closebook.functions.measures import governed_margin_pct
from closebook.operators.increments import iter_pending_loads
from closebook.operators.periods import sum_period_to_date
from closebook.operators.star import external_revenue, join_dimensions, revenue_lines
from closebook.sources.store import Store
from closebook.sources.warehouse import Source, Warehouse

MONTHLY_REVENUE = "monthly_revenue"
INVOICE_LINES = "invoice_lines"
NEW_DAYS = "new_days"
SUMS_BY_CODE = "sums_by_code"
# The columns that monthly revenue uses from each dimension, with the join key first.
MASTER_DATA = {
    "dim_division": ("division_id", "division"),
    "dim_product": ("product_id", "product_line"),
    "dim_date": ("date_key", "calendar_date"),
}


def incremental_revenue_refresh(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly revenue from files added since the last run, including late-arriving data.

    The measures are additive, so a run reads only new lines and the small monthly table. Each load is also
    stored aggregated by dimension key. When master data changes (e.g. a product is created after its first sale
    or moves to another product line), months are restated from those aggregates without rescanning old lines.
    """
    warehouse = Warehouse.open(spark, source).company_wide()
    store = Store.open(spark, output_dir, "incremental_revenue")
    keys = ["division", "product_line", "month"]
    measures = ["line_count", "net_revenue", "cogs", "units_sold"]
    ytd_partition = [
        "division",
        "product_line",
        warehouse.settings.fiscal.columns("month")["fiscal_year"],
    ]
    dimension_keys = [key for key, _ in MASTER_DATA.values()]
    master_data_hash = _hash_master_data(warehouse)

    def aggregate(df: DataFrame, group_keys: list[str]) -> DataFrame:
        last_loaded_at = F.max("last_loaded_at").alias("last_loaded_at")
        return df.groupBy(*group_keys).agg(
            *sum_measures(measures, empty_as_zero=True), last_loaded_at
        )

    def publish(totals_by_key: DataFrame, *existing_totals: DataFrame) -> None:
        totals = aggregate(
            union_by_name(
                [
                    join_dimensions(warehouse, totals_by_key, MASTER_DATA),
                    *existing_totals,
                ]
            ),
            keys,
        )
        year_to_date = sum_period_to_date("net_revenue", ytd_partition).alias(
            "net_revenue_ytd"
        )
        store.replace(
            MONTHLY_REVENUE,
            totals.select(*keys, *measures, year_to_date, "last_loaded_at"),
        )
        store.notes["master_data"] = master_data_hash
        store.commit()

    if MONTHLY_REVENUE in store and store.notes.get("master_data") != master_data_hash:
        publish(store.read(SUMS_BY_CODE))
    for batch in iter_pending_loads(
        store, warehouse, "fact_revenue", warehouse.settings.revenue_load_stops
    ):
        lines = external_revenue(warehouse.with_frames(fact_revenue=batch))
        store.append(
            SUMS_BY_CODE,
            aggregate(
                lines.withColumnRenamed("_loaded_at", "last_loaded_at"), dimension_keys
            ),
        )
        existing_totals = (
            [store.read(MONTHLY_REVENUE)] if MONTHLY_REVENUE in store else []
        )
        publish(spark.read.parquet(store.folders(SUMS_BY_CODE)[-1]), *existing_totals)
    return store.read(MONTHLY_REVENUE)


def _hash_master_data(warehouse: Warehouse) -> str:
    """Hash the `MASTER_DATA` columns for change detection, independently of row order and file layout."""
    hashes = union_by_name(
        warehouse.table(name).select(
            F.xxhash64(F.to_json(F.struct(*columns)))
            .cast("decimal(20,0)")
            .alias("hash")
        )
        for name, columns in MASTER_DATA.items()
    )
    return str(hashes.agg(F.sum("hash")).first()[0])


def conformed_invoice_lines(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write every reportable invoice line with its dimension attributes and margin, as the base for drill-downs.

    Each task writes its own input rows, one file per fiscal year partition, so the write adds no shuffle.
    """
    warehouse = Warehouse.open(spark, source).company_wide()
    store = Store.open(spark, output_dir, "conformed")
    lines = revenue_lines(
        warehouse, attributes=["customer_name", "currency_code"]
    ).select(
        "transaction_id",
        F.col("calendar_date").alias("invoice_date"),
        *("fiscal_year", "fiscal_quarter", "division", "region", "segment"),
        *("product_id", "product_line", "therapeutic_class"),
        *("customer_id", "customer_name", "channel", "currency_code", "quantity"),
        cast_money("net_revenue").alias("net_revenue"),
        "cogs",
        cast_money(F.expr("net_revenue - cogs")).alias("gross_profit"),
        governed_margin_pct().alias("gross_margin_pct"),
    )
    store.replace(INVOICE_LINES, lines, partition_by="fiscal_year")
    store.commit()
    return store.read(INVOICE_LINES)


def build_date_dimension(
    years: DataFrame, fiscal_calendar: FiscalCalendar
) -> DataFrame:
    """Generate date dimension rows for the calendar years from each input row's first_year through last_year."""
    days = years.selectExpr(
        "explode(sequence(make_date(first_year, 1, 1), make_date(last_year, 12, 31))) AS day"
    )
    day = F.col("day")
    return days.select(
        F.expr("year(day) * 10000L + month(day) * 100 + day(day) AS date_key"),
        day.alias("calendar_date"),
        *(
            column.alias(name)
            for name, column in fiscal_calendar.columns("day").items()
        ),
        F.month(day).alias("calendar_month"),
        F.quarter(day).alias("calendar_quarter"),
        weekday_name(day).alias("day_of_week"),
        is_business_day(day).alias("is_business_day"),
    )


def date_dimension_build(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    years: int = 5,
    fiscal_year_end_month: int | None = None,
) -> DataFrame:
    """Write the rows that extend dim_date by `years` full calendar years.

    `fiscal_year_end_month` falls back to the settings (June by default). If dim_date is empty, the
    rows start at the first year of the reporting history.
    """
    warehouse = Warehouse.open(spark, source)
    store = Store.open(spark, output_dir, "calendar")
    fiscal_calendar = FiscalCalendar(
        fiscal_year_end_month or warehouse.settings.fiscal_year_end_month
    )
    max_year = F.coalesce(
        F.year(F.max("calendar_date")), F.lit(warehouse.settings.history.first.year - 1)
    )
    bounds = warehouse.table("dim_date").agg(
        (max_year + 1).alias("first_year"), (max_year + years).alias("last_year")
    )
    store.replace(NEW_DAYS, build_date_dimension(bounds, fiscal_calendar))
    store.commit()
    return store.read(NEW_DAYS)
