"""Reading the raw exports and the study's derived tables."""

from cohortml.sources.csv import load_csv_table, table_name_from_path
from cohortml.sources.tables import (
    NOTE_COLUMNS,
    STAY_COLUMNS,
    raw_notes,
    raw_stays,
    read_table,
)

__all__ = [
    "NOTE_COLUMNS",
    "STAY_COLUMNS",
    "load_csv_table",
    "raw_notes",
    "raw_stays",
    "read_table",
    "table_name_from_path",
]
