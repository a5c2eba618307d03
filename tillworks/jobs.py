"""Registry of jobs exposed by the CLI."""

from tillworks.plans.audits import database as database_audits
from tillworks.plans.audits import exports as export_audits
from tillworks.plans.audits import reconciliation
from tillworks.plans.baskets import affinity
from tillworks.plans.estimates import customers as customer_estimates
from tillworks.plans.estimates import words as word_estimates
from tillworks.plans.exports import counts, database, dump, files
from tillworks.plans.loads import bulk, facts, history, ledger
from tillworks.plans.loads import orders as order_loads
from tillworks.plans.models import forecast, recommendations, repurchase, segments
from tillworks.plans.records import catalog, folders, lists, order_items, roster
from tillworks.plans.records import orders as order_records
from tillworks.plans.reports import cohorts, customers, departments, orders
from tillworks.plans.text import activity, documents, logs
from tillworks.streaming import customers as customer_streams
from tillworks.streaming import logs as log_streams
from tillworks.streaming import order_items as item_streams
from tillworks.streaming import orders as order_streams

JOBS = (
    customers.customer_summary,
    customers.orders_per_customer,
    customers.spend_per_customer,
    customers.customer_product_pairs,
    customers.products_per_customer,
    customers.top_customers_by_spend,
    customers.customer_department_spend,
    customers.customers_without_completed_orders,
    cohorts.customer_cohort_retention,
    departments.department_summary,
    departments.sales_per_department,
    departments.categories_per_department,
    departments.monthly_department_sales,
    departments.department_category_subtotals,
    departments.department_assortment,
    departments.top_products_per_department,
    orders.orders_with_customer_name,
    orders.order_items_with_customer,
    orders.order_totals,
    orders.daily_completed_revenue,
    orders.order_status_by_month,
    order_records.query_orders,
    order_records.orders_per_customer_from_files,
    order_records.order_date_conversion,
    order_records.first_orders,
    order_items.order_items_typed,
    order_items.order_items_loose_fields,
    catalog.catalog_sql_views,
    catalog.categories_loose_fields,
    roster.male_students_over,
    roster.male_student_names,
    roster.adult_students,
    roster.student_age_summary,
    lists.listed_quantity_counts,
    folders.query_folder,
    folders.stored_table,
    logs.log_word_count,
    logs.log_word_count_export,
    logs.top_log_words,
    activity.user_log_sessions,
    activity.product_cart_conversion,
    documents.document_lines,
    files.publish_orders,
    files.publish_completed_orders,
    files.completed_orders_to_csv,
    files.order_statuses_from_csv,
    files.orders_to_parquet,
    files.orders_to_nested_orc,
    files.orders_to_nested_json,
    files.export_schema_report,
    files.order_files_compaction,
    files.orders_in_one_file,
    counts.orders_per_customer_export,
    database.completed_orders_to_database,
    database.table_from_database,
    database.id_range_extract,
    database.orders_id_range_extract,
    dump.database_to_export_folders,
    bulk.bulk_load_exports,
    bulk.export_line_quarantine,
    order_loads.orders_upsert,
    order_loads.orders_month_refresh,
    history.order_version_history,
    facts.order_item_fact_table,
    ledger.update_customer_summary,
    export_audits.export_file_inventory,
    export_audits.repeated_key_audit,
    reconciliation.orders_reconciliation,
    reconciliation.order_items_reconciliation,
    database_audits.orphan_key_audit,
    database_audits.subtotal_mismatch_audit,
    customer_estimates.approx_products_per_customer,
    customer_estimates.approx_buyers_per_department,
    customer_estimates.approx_customer_spend_quantiles,
    word_estimates.approx_frequent_log_words,
    affinity.products_bought_together,
    affinity.frequent_product_sets,
    affinity.product_copurchase_rank,
    segments.customer_segments,
    repurchase.customer_repurchase_prediction,
    recommendations.product_recommendations,
    recommendations.recommendation_backtest,
    forecast.department_demand_forecast,
    forecast.demand_forecast_backtest,
    item_streams.order_items_resumable_load,
    item_streams.stream_department_sales,
    log_streams.stream_log_word_count,
    order_streams.stream_completed_orders_export,
    order_streams.stream_daily_order_counts,
    order_streams.stream_order_latest_state,
    customer_streams.stream_customer_summary,
)
