"""Names and fixed values of the dictionary and its history.

An administrative-boundary dictionary arrives as one ``;``-separated text
extract per level (``admin_lev<N>.txt``).  Each extract line names a unit, its
id and the ids of its ancestors at every level.  The dictionary flattens those
lines into a parent-child table and keeps every version of every unit as a
type 2 slowly changing dimension.
"""

from __future__ import annotations

import datetime as _dt

# Levels whose extract files make up the dictionary.  Level 7 is never loaded;
# level 10 is delivered and can be a parent, but is not loaded either.
LOADED_LEVELS: tuple[int, ...] = (2, 3, 4, 5, 6, 8, 9)

# Levels for which an extract file may be delivered.
DELIVERED_LEVELS: tuple[int, ...] = (2, 3, 4, 5, 6, 7, 8, 9, 10)

# Ancestor levels searched for a unit's parent, nearest (deepest) first.  The
# first non-empty ancestor id in this order is the parent; level 7 never counts.
PARENT_SEARCH_LEVELS: tuple[int, ...] = (10, 9, 8, 6, 5, 4, 3, 2)

# Column names of a level extract, as written in its header line.
KEY = "OSM_ID"
NAME = "NAME"
PARENT = "PAR_OSM_ID"
LEVEL = "LEVEL"
VALID_FROM = "VALID_FROM"
VALID_TO = "VALID_TO"


def ancestor_column(level: int) -> str:
    """Header name of the extract column holding the ancestor id at ``level``."""
    return f"ADMIN_L{level}D"


# Columns every extract header must contain, in canonical order.
REQUIRED_EXTRACT_COLUMNS: tuple[str, ...] = (
    "OSM_ID", "NAME", "ADMIN_L2D", "ADMIN_L3D", "ADMIN_L4D", "ADMIN_L5D",
    "ADMIN_L6D", "ADMIN_L8D", "ADMIN_L9D", "ADMIN_L10D",
)

# All ancestor columns a delivered line may carry, level 7 included.
ANCESTOR_COLUMNS: tuple[str, ...] = tuple(ancestor_column(lv) for lv in DELIVERED_LEVELS)

# The dictionary row and the history row, in stored order.
SNAPSHOT_COLUMNS: tuple[str, ...] = (KEY, PARENT, NAME, LEVEL)
HISTORY_COLUMNS: tuple[str, ...] = (KEY, PARENT, NAME, LEVEL, VALID_FROM, VALID_TO)

# Attributes whose change opens a new version.  LEVEL is carried, not tracked.
TRACKED_COLUMNS: tuple[str, ...] = (NAME, PARENT)

# The last valid day of a current (open) version, as a date and as stored text.
# Stored histories may also spell it in ISO form; both mean "open".
OPEN_END = _dt.date(9999, 12, 31)
OPEN_END_TEXT = "31-12-9999"
OPEN_END_SPELLINGS: tuple[str, ...] = ("31-12-9999", "9999-12-31")

# Text formats of stored dates: ISO for real days, day-first for the open end.
ISO_DATE_FORMAT = "yyyy-MM-dd"
DAY_FIRST_DATE_FORMAT = "dd-MM-yyyy"

# Separator of the extract files and of the CSV history.
SEPARATOR = ";"

# Schema of the history as held in memory.
HISTORY_DDL = (
    "OSM_ID string, PAR_OSM_ID string, NAME string, LEVEL int, "
    "VALID_FROM date, VALID_TO date"
)
# Schema of the history as stored text.
HISTORY_TEXT_DDL = (
    "OSM_ID string, PAR_OSM_ID string, NAME string, LEVEL string, "
    "VALID_FROM string, VALID_TO string"
)


def as_date(value) -> _dt.date:
    """Accept a ``datetime.date`` or ``yyyy-MM-dd`` text and return a date."""
    if value is None:
        raise ValueError("a date is required")
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def run_date_or_today(value=None) -> _dt.date:
    """The run date: the given one, or today's date read once, so every part of a run agrees."""
    return _dt.date.today() if value is None else as_date(value)
