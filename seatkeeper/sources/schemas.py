"""Schemas for input tables and job outputs, as Spark DDL strings."""

AUDIT_PAYLOAD = """struct<audit_log: struct<
    service_name: string,
    method_name: string,
    authentication_info: struct<principal_email: string, principal_subject: string>>>"""

LOG_ENTRIES = f"""
    insert_id string, log_time timestamp, receive_time timestamp, log_name string,
    severity string, engine_id string, proto_payload {AUDIT_PAYLOAD}, json_payload string"""

# Each exported line contains a log entry whose timestamps are unparsed strings.
EXPORTED_ENTRY = f"""struct<
    insert_id: string, log_time: string, receive_time: string, log_name: string,
    severity: string, engine_id: string, proto_payload: {AUDIT_PAYLOAD}, json_payload: string>"""

LICENSE_RECORD = """
    user_principal string, license_assignment_state string, create_time timestamp,
    last_login_time timestamp, license_config string"""

INPUTS = {
    "log_entries": LOG_ENTRIES,
    "log_export_lines": "line_id bigint, file_name string, line_text string",
    "user_licenses": f"""
        row_order bigint, source_order bigint, parent_resource string, {LICENSE_RECORD}""",
    "license_pages": f"""
        page_id bigint, parent_resource string, licenses array<struct<{LICENSE_RECORD}>>,
        page_error string""",
    "license_updates": """
        update_id bigint, update_time timestamp, parent_resource string, user_principal string,
        license_assignment_state string, license_config string, delete_unassigned boolean""",
    "usage_metrics": """
        usage_date string, engine_id string, data_source string, daily_active_user_count double,
        search_count double, answer_count double, seats_purchased double, seats_claimed double""",
    "user_requests": "request_id bigint, request_kind string, user_email string, dry_run boolean",
    "trail_entries": """
        insert_id string, log_time timestamp, event string, run_id string, dry_run boolean,
        user_email string, last_activity string, revoked boolean, message string,
        error_text string, inactivity_threshold_days int, total_inactive_users bigint,
        total_revoked bigint, total_failed bigint""",
    "store_replies": """
        reply_id bigint, reply_time timestamp, parent_resource string, user_principal string,
        reply_status string, error_text string""",
    "subscriptions": """
        parent_resource string, source_order bigint, list_error string, update_error string""",
    "license_configs": "license_config string, subscription_tier string",
    "product_names": "lookup_key string, key_kind string, display_name string",
}

# JSON has no schema to validate and may omit null fields, but these keys must appear at least once.
_REQUIRED_LICENSE_KEYS = (
    "parent_resource",
    "user_principal",
    "license_assignment_state",
)
REQUIRED_JSON_KEYS = {
    "log_entries": ("insert_id", "log_time", "log_name"),
    "user_licenses": (*_REQUIRED_LICENSE_KEYS, "last_login_time"),
    "license_pages": (*_REQUIRED_LICENSE_KEYS, "last_login_time"),
    "license_updates": (*_REQUIRED_LICENSE_KEYS, "update_id", "update_time"),
    "user_requests": ("request_id", "request_kind"),
}

LICENSE_RECORD_COLUMNS = (
    "user_principal",
    "license_assignment_state",
    "create_time",
    "last_login_time",
    "license_config",
)
LICENSE_COLUMNS = (
    "row_order",
    "source_order",
    "parent_resource",
    *LICENSE_RECORD_COLUMNS,
)

# The columns of a CSV audit report, in order. All are strings.
REPORT_COLUMNS = (
    "user_email",
    "license_assigned_date",
    "license_type",
    "last_used_date",
    "prompt",
)

TRAIL_ATTEMPTS = """
    run_id string, parent_resource string, user_email string, event string, last_activity string,
    revoked boolean, dry_run boolean, message string, error_text string, severity string,
    logged_at string, agent string"""

TRAIL_SUMMARIES = """
    run_id string, event string, inactivity_threshold_days int, total_inactive_users bigint,
    total_revoked bigint, total_skipped bigint, total_failed bigint, dry_run boolean,
    severity string, logged_at string, agent string"""
