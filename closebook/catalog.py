"""Registry of queries that can be run by name. Each takes a SparkSession and a source, and returns a DataFrame."""

from __future__ import annotations

from closebook.jobs import (
    compaction,
    daily,
    history,
    intake,
    loads,
    packs,
    pages,
    refresh,
    snapshots,
    tables,
    validation,
)
from closebook.jobs import expenses as expense_jobs
from closebook.plans import (
    access,
    audits,
    bridges,
    budgets,
    checks,
    currency,
    customers,
    expenses,
    forecast,
    ledger,
    margin,
    monitoring,
    pricing,
    revenue,
    slicing,
    summary,
    views,
)
from closebook.streaming import expenses as expense_streams
from closebook.streaming import revenue as revenue_streams

# Business reports. They respect the warehouse's filters, including the user's role and slicers.
REPORTS = (
    views.revenue_by_division_view,
    views.opex_variance_view,
    views.constant_currency_view,
    views.margin_bridge_view,
    slicing.sliced_revenue_measures,
    slicing.sliced_expense_measures,
    slicing.sliced_bridge_measures,
    slicing.sliced_currency_measures,
    summary.summary_cards,
    summary.card_yoy_directions,
    summary.revenue_ytd_vs_plan,
    summary.revenue_trend_vs_prior_year,
    summary.division_revenue_ranking,
    summary.leading_lines_per_month,
    summary.monthly_profit_and_loss,
    revenue.revenue_time_intelligence,
    revenue.product_line_trend,
    revenue.division_quarter_matrix,
    revenue.drill_through_monthly,
    customers.channel_revenue_yoy,
    customers.top_customers,
    customers.customer_mix_bridge,
    customers.customer_product_drill,
    customers.approx_active_customers,
    margin.margin_cards,
    margin.margin_hierarchy_rollup,
    margin.margin_trend_top_divisions,
    margin.division_margin_scatter,
    margin.margin_mix_shift,
    expenses.opex_measures_by_cost_center,
    expenses.opex_hierarchy_rollup,
    expenses.top_cost_centers_by_variance_pct,
    expenses.top_cost_centers_by_abs_variance,
    expenses.department_actual_vs_budget,
    expenses.opex_trend_rolling_average,
    expenses.opex_variance_heatmap,
    expenses.opex_overrun_episodes,
    expenses.opex_reorg_restatement,
    budgets.original_vs_reforecast_budget,
    bridges.margin_waterfall,
    bridges.period_margin_waterfall,
    bridges.bridge_period_toggle,
    bridges.quarterly_board_bridge,
    bridges.sku_level_bridge,
    bridges.variance_by_division,
    bridges.variance_waterfall,
    bridges.returns_effect,
    currency.constant_currency_growth,
    currency.daily_rate_conversion,
    currency.fx_rate_coverage,
    pricing.approx_unit_price_quantiles,
    pricing.price_elasticity_by_line,
    forecast.revenue_outlook_vs_plan,
    forecast.revenue_forecast_backtest,
)

# Data quality metrics, always computed over the whole warehouse. Like checks, they are denied to restricted roles.
AUDITS = (
    monitoring.refresh_status_cards,
    monitoring.null_rates_by_field,
    monitoring.orphan_counts_by_path,
    monitoring.daily_load_counts,
    audits.unmapped_codes,
    audits.revenue_exclusion_walk,
    audits.duplicate_revenue_inflation,
    audits.snapshot_restatement_audit,
    ledger.gl_cutoff_walk,
    ledger.gl_line_breaks,
)

# Data quality checks. Each returns only violations, so an empty result is a pass.
CHECKS = (
    checks.check_row_count_deviation,
    checks.check_loaded_today,
    checks.check_load_size,
    checks.check_load_freshness,
    checks.check_orphan_keys,
    checks.check_required_nulls,
    checks.check_null_rates,
    checks.check_revenue_reconciliation,
    checks.check_duplicate_transactions,
    checks.check_opex_double_loads,
    checks.check_view_grain,
    checks.check_budget_completeness,
    checks.check_budget_gaps,
)

# Batch jobs that maintain tables, logs or snapshots in an output folder.
JOBS = (
    refresh.daily_refresh_run,
    refresh.morning_import_run,
    daily.landed_files_to_reports_run,
    validation.post_refresh_validation,
    validation.validation_query_suite,
    validation.gl_monthly_reconciliation,
    history.latest_validation_results,
    snapshots.kpi_snapshot_export,
    snapshots.kpi_snapshot_backfill,
    pages.all_pages_refresh,
    loads.revenue_file_load,
    loads.opex_file_load,
    loads.late_returns_merge,
    loads.fx_file_upsert,
    expense_jobs.opex_reload_merge,
    expense_jobs.budget_reforecast_merge,
    tables.incremental_revenue_refresh,
    tables.conformed_invoice_lines,
    tables.date_dimension_build,
)

# Streaming jobs, which can run once or continuously.
STREAMS = (
    revenue_streams.stream_revenue_totals,
    revenue_streams.stream_load_monitor,
    revenue_streams.stream_latest_invoice_lines,
    expense_streams.stream_opex_budget_status,
)

QUERIES = (*REPORTS, *AUDITS, *CHECKS, *JOBS, *STREAMS)

# Commands that need inputs beyond the warehouse tables: files, accounts, or another job's output.
TOOLS = (
    access.slicer_values,
    intake.take_in_csv_folders,
    packs.publish_report_packs,
    compaction.fold_merged_changes,
    compaction.fold_streamed_changes,
)
