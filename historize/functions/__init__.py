"""Column expressions used by the curation and dimensional operators."""

from historize.functions.columns import (
    changed_null_safe,
    changed_strict,
    classify_identifier,
    close_date,
    current_flag,
    date_key,
    effective_date,
    identifier_rank,
    open_end_date,
    status_flag,
    strip_annotation,
    trim_spaces,
)

__all__ = [
    "changed_null_safe",
    "changed_strict",
    "classify_identifier",
    "close_date",
    "current_flag",
    "date_key",
    "effective_date",
    "identifier_rank",
    "open_end_date",
    "status_flag",
    "strip_annotation",
    "trim_spaces",
]
