"""Report labels for trial status and study type."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower

# Default labels for a null status and a null study type.
UNKNOWN_STATUS = "unknown"
UNKNOWN_TYPE = "Unknown"


def status_label(status: Column | str = "overall_status") -> Column:
    """Return the lowercased status. It is not trimmed, so padded values form separate groups."""
    return lower(coalesce(status, lit(UNKNOWN_STATUS)))


def type_label(study_type: Column | str = "study_type") -> Column:
    """Return the study type unchanged, or ``UNKNOWN_TYPE`` if it is null."""
    return coalesce(study_type, lit(UNKNOWN_TYPE))
