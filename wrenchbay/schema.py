"""Declared shape of the repair-shop tables.

The shop's systems export eleven raw tables plus a change log.  Every raw
column except the bill amount and the change-log bookkeeping arrives as text;
this module records what each column is *declared* to be (width, type,
required, key, reference) so that ingest, validation and mutations all read
the same rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

TEXT = "text"
DATE = "date"
MONEY = "money"

# decimal(7,2): the declared type of every amount of money.
MONEY_TYPE = T.DecimalType(7, 2)
MONEY_LIMIT = "99999.99"


@dataclass(frozen=True)
class Column:
    name: str
    kind: str = TEXT
    width: int | None = None
    required: bool = False
    upper: bool = False
    raw_type: T.DataType = field(default_factory=T.StringType)

    @property
    def output_type(self) -> T.DataType:
        if self.kind == DATE:
            return T.DateType()
        if self.kind == MONEY:
            return MONEY_TYPE
        return T.StringType()


@dataclass(frozen=True)
class Reference:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Table:
    name: str
    published_name: str
    columns: tuple[Column, ...]
    key: str | None = None
    references: tuple[Reference, ...] = ()
    default_status: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")

    @property
    def raw_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.raw_type, True) for c in self.columns])

    @property
    def output_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.output_type, True) for c in self.columns])

    @property
    def required_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def is_link(self) -> bool:
        return self.key is None


def _id(name: str, width: int, required: bool = False) -> Column:
    return Column(name, TEXT, width, required, upper=True)


CUSTOMERS = Table(
    "customers",
    "customer",
    (
        _id("customer_id", 15, True),
        Column("customer_name", TEXT, 20, True),
        Column("telephone_number", TEXT, 13),
    ),
    key="customer_id",
)

APPOINTMENTS = Table(
    "appointments",
    "appointment",
    (
        _id("appt_number", 10, True),
        _id("customer_id", 15),
        Column("appt_date", DATE, None, True),
        Column("appt_time", TEXT, 20, True),
    ),
    key="appt_number",
    references=(Reference("customer_id", "customers", "customer_id"),),
)

VEHICLES = Table(
    "vehicles",
    "vehicle",
    (
        _id("vin", 17, True),
        _id("customer_id", 15),
        Column("make", TEXT, 20, True),
        Column("model", TEXT, 20, True),
        Column("year", TEXT, 5),
    ),
    key="vin",
    references=(Reference("customer_id", "customers", "customer_id"),),
)

BILLS = Table(
    "bills",
    "bill",
    (
        _id("bill_number", 20, True),
        _id("customer_id", 15),
        Column("payment_date", DATE, None, True),
        Column("payment_type", TEXT, 15, True),
        Column("total_bill", MONEY, None, True, raw_type=T.DecimalType(9, 2)),
    ),
    key="bill_number",
    references=(Reference("customer_id", "customers", "customer_id"),),
)

SERVICES = Table(
    "services",
    "service",
    (
        _id("service_id", 15, True),
        Column("start_date", DATE, None, True),
        Column("finish_date", DATE),
        Column("service_status", TEXT, 15, True),
    ),
    key="service_id",
    # The shop's own spelling of the default status, kept as stored.
    default_status="incomeplete",
)

SERVICE_COST = Table(
    "service_cost",
    "service_cost",
    (_id("service_id", 15), _id("bill_number", 20)),
    references=(
        Reference("service_id", "services", "service_id"),
        Reference("bill_number", "bills", "bill_number"),
    ),
)

VEHICLE_RECEIVES = Table(
    "vehicle_receives",
    "vehicle_receives",
    (_id("vin", 17), _id("service_id", 15)),
    references=(
        Reference("vin", "vehicles", "vin"),
        Reference("service_id", "services", "service_id"),
    ),
)

MECHANICS = Table(
    "mechanics",
    "mechanic",
    (
        _id("mechanic_id", 15, True),
        _id("customer_id", 15),
        Column("mechanic_name", TEXT, 20, True),
        Column("phone_number", TEXT, 13, True),
    ),
    key="mechanic_id",
    references=(Reference("customer_id", "customers", "customer_id"),),
)

PARTS = Table(
    "parts",
    "part",
    (
        _id("part_id", 15, True),
        Column("part_category", TEXT, 25, True),
        Column("part_quantity", TEXT, 10, True),
        Column("purchase_price", MONEY),
    ),
    key="part_id",
)

MECHANIC_USES = Table(
    "mechanic_uses",
    "mechanic_uses",
    (_id("mechanic_id", 15), _id("part_id", 15)),
    references=(
        Reference("mechanic_id", "mechanics", "mechanic_id"),
        Reference("part_id", "parts", "part_id"),
    ),
)

MECHANIC_PERFORMS = Table(
    "mechanic_performs",
    "mechanic_performs",
    (_id("mechanic_id", 15), _id("service_id", 15)),
    references=(
        Reference("mechanic_id", "mechanics", "mechanic_id"),
        Reference("service_id", "services", "service_id"),
    ),
)

# Parents before children: a valid load order.
SHOP_TABLES: tuple[Table, ...] = (
    CUSTOMERS,
    APPOINTMENTS,
    VEHICLES,
    BILLS,
    SERVICES,
    SERVICE_COST,
    VEHICLE_RECEIVES,
    MECHANICS,
    PARTS,
    MECHANIC_USES,
    MECHANIC_PERFORMS,
)

TABLES: dict[str, Table] = {t.name: t for t in SHOP_TABLES}
ENTITY_TABLES: tuple[Table, ...] = tuple(t for t in SHOP_TABLES if t.key is not None)

CHANGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("target_table", T.StringType(), True),
        T.StructField("row_key", T.StringType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("column_name", T.StringType(), True),
        T.StructField("new_value", T.StringType(), True),
        T.StructField("changed_at", T.TimestampType(), True),
    ]
)

# change_log.target_table value -> raw table name
CHANGE_TARGETS: dict[str, str] = {
    "customer": "customers",
    "mechanic": "mechanics",
    "service": "services",
    "bill": "bills",
    "appointment": "appointments",
    "vehicle": "vehicles",
    "part": "parts",
}

# The walk-in counter account: a customer with no vehicles that holds a large
# share of appointments and bills (the hot key of every customer_id column).
WALK_IN_CUSTOMER = "C-000000000"


def children_of(parent: str) -> list[tuple[Table, Reference]]:
    """Every (child table, reference) whose foreign key points at `parent`."""
    return [(t, r) for t in SHOP_TABLES for r in t.references if r.parent == parent]
