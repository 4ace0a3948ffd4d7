"""Readers for the three raw inputs, each with a declared schema."""

from shopstream.sources.tables import (
    APP_LOG_SCHEMA, DB_CHANGES_SCHEMA, USER_INFO_SCHEMA,
    read_app_log, read_db_changes, read_user_info, read_user_dimension,
    table_path,
)

__all__ = [
    "APP_LOG_SCHEMA", "DB_CHANGES_SCHEMA", "USER_INFO_SCHEMA",
    "read_app_log", "read_db_changes", "read_user_info", "read_user_dimension",
    "table_path",
]
