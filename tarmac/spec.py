"""Table specifications: which columns of a table play which role.

Operators never hard-code a flight column. They read the roles they need
from a :class:`TableSpec`, so the same cleaning, encoding, sampling and
evaluation code runs on any table with a binary outcome. ``FLIGHTS`` is the
preset for the on-time flight records this library was built around.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    """Roles of the columns of one table with a binary outcome.

    key          row key; copies of a row share it. ``None`` if the table has none.
    label        the 0/1 outcome.
    guard        (column, value): rows whose column differs from value, or is null,
                 are stray rows and are dropped first.
    calendar     integer columns used as unscaled features, never checked by cleaning.
    categorical  text categories, one-hot encoded. Integral ids among them are
                 written as plain decimal digits.
    measures     numeric columns that must be present and strictly positive, in the
                 order the cleaned table stores them.
    scaled       the measures in feature order; each is divided by its standard
                 deviation without centring.
    slot_names   prefix of each categorical column's one-hot slot names.
    """

    key: str | None
    label: str
    guard: tuple[str, object] | None
    calendar: tuple[str, ...]
    categorical: tuple[str, ...]
    measures: tuple[str, ...]
    scaled: tuple[str, ...]
    slot_names: dict = field(default_factory=dict)

    @property
    def required(self) -> tuple[str, ...]:
        """Columns that must be neither null nor NaN, in the order they are checked."""
        return (self.label, *self.measures, *self.categorical)

    @property
    def cleaned_columns(self) -> tuple[str, ...]:
        """Column order of the cleaned table."""
        key = (self.key,) if self.key else ()
        return (*key, *self.calendar, *self.categorical, *self.measures, self.label)

    @property
    def modelling_columns(self) -> tuple[str, ...]:
        """The cleaned columns without the key."""
        return (*self.calendar, *self.categorical, *self.measures, self.label)

    def slot_prefix(self, column: str) -> str:
        return self.slot_names.get(column, column)


# The on-time flight records: the delay label is DEP_DEL15, 2019 is the
# operating year, and carrier, origin and destination are the categories.
FLIGHTS = TableSpec(
    key="flight_id",
    label="DEP_DEL15",
    guard=("YEAR", 2019),
    calendar=("MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK"),
    categorical=("OP_UNIQUE_CARRIER", "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID"),
    measures=("AIR_TIME", "DISTANCE"),
    scaled=("DISTANCE", "AIR_TIME"),
    slot_names={
        "OP_UNIQUE_CARRIER": "carrier",
        "ORIGIN_AIRPORT_ID": "origin",
        "DEST_AIRPORT_ID": "dest",
    },
)

# The same records parsed from CSV exports, keyed by their source line.
FLIGHT_LINES = TableSpec(
    key=None,
    label=FLIGHTS.label,
    guard=FLIGHTS.guard,
    calendar=FLIGHTS.calendar,
    categorical=FLIGHTS.categorical,
    measures=FLIGHTS.measures,
    scaled=FLIGHTS.scaled,
    slot_names=FLIGHTS.slot_names,
)
