"""Sources and sinks: declared-schema Parquet reads and catalog-table writes."""

from courtcast.sources.tables import (
    DEFAULT_DATABASE,
    check_every_file,
    create_partitioned_table,
    replace_partitions,
    table_property,
    SchemaMismatch,
    read_declared,
    read_table,
    scan_game_log,
    shared_work_dir,
    table_path,
    write_table,
)

__all__ = [
    "DEFAULT_DATABASE",
    "check_every_file",
    "create_partitioned_table",
    "replace_partitions",
    "table_property",
    "SchemaMismatch",
    "read_declared",
    "read_table",
    "scan_game_log",
    "shared_work_dir",
    "table_path",
    "write_table",
]
