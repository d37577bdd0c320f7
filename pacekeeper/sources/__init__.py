"""Readers for the activity tables, staged files and their streams."""

from pacekeeper.sources.tables import (
    read_activity_table, read_table, stream_table, table_path)
from pacekeeper.sources.staged import conform_staged, read_staging_folder

__all__ = ["read_activity_table", "read_table", "stream_table", "table_path",
           "conform_staged", "read_staging_folder"]
