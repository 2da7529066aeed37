"""Sources, conforming and sinks for declared tables."""

from tablewarden.sources.conform import FAILED_COLUMNS, apply_defaults, coerce_types
from tablewarden.sources.tables import (
    SchemaMismatch,
    declared_order,
    read_dataset,
    read_table,
    simple_type_name,
    write_table,
)

__all__ = [
    "FAILED_COLUMNS",
    "SchemaMismatch",
    "apply_defaults",
    "coerce_types",
    "declared_order",
    "read_dataset",
    "read_table",
    "simple_type_name",
    "write_table",
]
