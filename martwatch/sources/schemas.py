"""Declared schemas for all inputs, keyed by file or folder name."""

INPUT_SCHEMAS = {
    "src_customers": """
        row_id bigint, extract_date date, customer_id string, first_name string, last_name string,
        email string, phone string, address string, city string, state string, zip_code string,
        status string, created_at timestamp, updated_at timestamp""",
    "src_products": """
        row_id bigint, extract_date date, product_id string, name string, category string,
        price decimal(10,2), cost decimal(10,2), stock_quantity int, supplier string, status string,
        created_at timestamp, updated_at timestamp""",
    "src_orders": """
        order_id string, customer_id string, order_date timestamp, order_status string,
        total_amount decimal(10,2), shipping_address string, shipping_city string,
        shipping_state string, shipping_zip string, created_at timestamp, updated_at timestamp""",
    "src_order_items": """
        order_item_id string, order_id string, product_id string, quantity int,
        unit_price decimal(10,2), line_total decimal(10,2), discount decimal(10,2),
        created_at timestamp""",
    "src_payments": """
        payment_id string, order_id string, payment_method string, payment_status string,
        amount decimal(10,2), payment_date timestamp, transaction_id string, created_at timestamp""",
    "valuations": """
        valuation_id bigint, account_nk string, valuation_date_type string, source_system string,
        effective_date date, valuation_entity_type string, amount decimal(18,2), is_current string,
        is_latest_balance string, updated_time_stamp timestamp""",
    "run_log_lines": """
        event_id bigint, logged_at timestamp, ingested_at timestamp, log_stream string,
        message string""",
    "metric_samples": """
        job_name string, job_run_id string, metric_name string, metric_type string,
        sampled_at timestamp, value double""",
    "execution_polls": """
        record_id bigint, fetched_at timestamp, execution_arn string, state_machine_arn string,
        name string, status string, start_date string, stop_date string, error string, cause string""",
    "batch_job_runs": """
        job_run_id string, job_name string, job_run_state string, started_on string,
        completed_on string, execution_time int, max_capacity double, number_of_workers int,
        error_message string""",
    "project_files": """
        file_id bigint, project_id bigint, file_name string, written_at timestamp, content string""",
    "relationship_rows": """
        sheet_id bigint, row_no bigint, entity string, model_view string, base_bde_trigger string,
        base_bde_time_travel string, base_bde_dependancy string, dependent_bde_time_travel string,
        parallel_lookup string, reference_lookup string, base_bde_time_travel_status string""",
}
