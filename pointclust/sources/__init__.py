"""Reading inputs and storing results."""

from pointclust.sources.samples import generate_box, sample_dataset
from pointclust.sources.sinks import table_exists, write_if_absent
from pointclust.sources.tables import (
    SchemaMismatchError,
    read_declared,
    read_survey_points,
    read_table,
)

__all__ = [
    "SchemaMismatchError",
    "generate_box",
    "read_declared",
    "read_survey_points",
    "read_table",
    "sample_dataset",
    "table_exists",
    "write_if_absent",
]
