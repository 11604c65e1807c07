"""Schemas and cleansing rules for clicks, catalogue listings and the enriched table."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Dataset:
    """Schema and rules for converting a feed's raw string rows to typed rows.

    Attributes:
        name: Feed name used in reports and folder names.
        columns: Raw string columns, in file and message order.
        keys: Business key. A row whose key is missing or null-like is rejected.
        types: Target type of each non-string column.
        lower_case: String columns to lowercase; all others are uppercased.
    """

    name: str
    columns: tuple[str, ...]
    keys: tuple[str, ...]
    types: Mapping[str, str] = field(default_factory=dict)
    lower_case: tuple[str, ...] = ()

    @property
    def attributes(self) -> tuple[str, ...]:
        """The non-key columns, in schema order."""
        return tuple(name for name in self.columns if name not in self.keys)


# Column order, keys, types and case rules of the two feeds.
CLICKS = Dataset(
    name="click",
    columns=(
        "id",
        "event_timestamp",
        "device_type",
        "session_id",
        "visitor_id",
        "item_id",
        "redirection_source",
    ),
    keys=("session_id", "item_id"),
    types={"event_timestamp": "timestamp"},
    lower_case=("device_type", "redirection_source"),
)
ITEMS = Dataset(
    name="item",
    columns=("item_id", "item_price", "product_type", "department_name"),
    keys=("item_id",),
    types={"item_price": "float"},
    lower_case=("department_name",),
)

# Schema of the staging and production tables: one row per session and viewed item.
ENRICHED_SCHEMA = (
    "item_id string, id string, event_timestamp timestamp, device_type string, "
    "session_id string, visitor_id string, redirection_source string, "
    "item_price float, product_type string, department_name string"
)
ENRICHED_COLUMNS = tuple(column.split()[0] for column in ENRICHED_SCHEMA.split(","))

# Columns that must be populated before a staged row is promoted to production.
REQUIRED_IN_PRODUCTION = ("id", "session_id", "visitor_id")
