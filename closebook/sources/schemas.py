"""Explicit schemas for the warehouse tables, so opening a table triggers no schema inference job."""

from __future__ import annotations

from pyspark.sql import DataFrame

AMOUNT_TYPE = "decimal(15,2)"

SCHEMAS: dict[str, dict[str, str]] = {
    # One row per invoice line, with amounts in the line's currency. Returns are negative.
    "fact_revenue": {
        "transaction_id": "string",
        "division_id": "string",
        "product_id": "string",
        "customer_id": "string",
        "currency_id": "string",
        "date_key": "bigint",
        "gross_amount": AMOUNT_TYPE,
        "return_amount": AMOUNT_TYPE,
        "adjustment_amount": AMOUNT_TYPE,
        "cogs": AMOUNT_TYPE,
        "quantity": "int",
        "is_intercompany": "boolean",
        "is_test_data": "boolean",
        "_loaded_at": "timestamp_ntz",
    },
    # Intended grain: one row per cost center, category and month.
    "fact_opex": {
        "cost_center_id": "string",
        "date_key": "bigint",
        "expense_category": "string",
        "actual_amount": AMOUNT_TYPE,
        "budget_amount": AMOUNT_TYPE,
        "is_test_data": "boolean",
        "_loaded_at": "timestamp_ntz",
    },
    # Daily exchange rates. EUR/USD is quoted in dollars per euro.
    "fact_fx_rates": {
        "currency_pair": "string",
        "rate_date": "date",
        "rate": "decimal(12,6)",
    },
    "dim_division": {
        "division_id": "string",
        "division": "string",
        "region": "string",
        "segment": "string",
    },
    "dim_product": {
        "product_id": "string",
        "product_name": "string",
        "product_line": "string",
        "therapeutic_class": "string",
    },
    "dim_customer": {
        "customer_id": "string",
        "customer_name": "string",
        "channel": "string",
        "territory": "string",
    },
    # successor_id references the cost center that replaced this one in a reorganization.
    "dim_cost_center": {
        "cost_center_id": "string",
        "cost_center_name": "string",
        "department": "string",
        "function_area": "string",
        "successor_id": "string",
    },
    "dim_currency": {
        "currency_id": "string",
        "currency_code": "string",
        "currency_name": "string",
    },
    # One row per calendar day, with date_key formatted as YYYYMMDD.
    "dim_date": {
        "date_key": "bigint",
        "calendar_date": "date",
        "fiscal_year": "int",
        "fiscal_quarter": "int",
        "fiscal_month": "int",
        "calendar_month": "int",
        "calendar_quarter": "int",
        "day_of_week": "string",
        "is_business_day": "boolean",
    },
    # The raw lines of CSV files for the 'revenue', 'opex' and 'fx' feeds. Line 1 of a file is its header.
    "landing_lines": {
        "line_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
        "received_at": "timestamp_ntz",
    },
    # Every version of the 'opex' and 'revenue' plans. approved_at is null for drafts.
    "budget_versions": {
        "plan_line_id": "bigint",
        "plan_kind": "string",
        "cost_center_id": "string",
        "expense_category": "string",
        "division_id": "string",
        "date_key": "bigint",
        "version_no": "int",
        "amount": AMOUNT_TYPE,
        "approved_at": "timestamp_ntz",
    },
    # General ledger postings, with revenue positive. transaction_id is null for manual entries.
    "gl_extract": {
        "journal_line_id": "bigint",
        "transaction_id": "string",
        "accounting_date": "date",
        "division_id": "string",
        "currency_id": "string",
        "account": "string",
        "amount": AMOUNT_TYPE,
        "memo": "string",
    },
}

LOADED_FACTS = ("fact_revenue", "fact_opex")
GROWING_DIMENSIONS = ("dim_customer", "dim_cost_center")

# Dimensions referenced by each fact table.
DIMENSIONS = {
    "fact_revenue": (
        "dim_division",
        "dim_product",
        "dim_customer",
        "dim_currency",
        "dim_date",
    ),
    "fact_opex": ("dim_cost_center", "dim_date"),
}
# Dimensions that a fact row must match to be included in reports.
REQUIRED_DIMENSIONS = {
    "fact_revenue": ("dim_division", "dim_product"),
    "fact_opex": ("dim_cost_center",),
}


def build_schema_ddl(table: str, without: str | None = None) -> str:
    return ", ".join(
        f"{name} {data_type}"
        for name, data_type in SCHEMAS[table].items()
        if name != without
    )


def cast_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Cast mismatched columns, such as double amounts or timezone-aware load timestamps, to their declared types."""
    schema = SCHEMAS[table]
    casts = {
        name: df[name].cast(schema[name])
        for name, dtype in df.dtypes
        if schema.get(name, dtype) != dtype
    }
    return df.withColumns(casts) if casts else df


def format_join_path(fact: str, dimension: str) -> str:
    return f"{fact} -> {dimension}"


def get_primary_key(dimension: str) -> str:
    """Return a dimension's primary key (its first column). Fact tables use the same name for the foreign key."""
    return next(iter(SCHEMAS[dimension]))
