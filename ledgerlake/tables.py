"""Definitions of the bank's twelve source tables and their bronze and silver schemas."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()

# CDC messages encode dates as epoch days and timestamps as epoch microseconds.
_WIRE_TYPES = {DATE: INT, TIMESTAMP: BIGINT}

# Sort order of CDC events. Priority only breaks ties between two logs of the same table.
CHANGE_ORDER = ("cdc_timestamp", "cdc_offset", "cdc_priority")

# Broker offsets are per partition, so the partition ID goes above these bits to avoid collisions.
OFFSET_BITS = 48
# Offsets at or above this value are hashes, used for feeds that provide no offsets.
FIRST_HASHED_OFFSET = 1 << 62


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class SourceTable:
    """A table in the core banking system. The first column is the source primary key."""

    name: str
    columns: dict[str, DataType]
    silver_key: str = "id"
    keeps_history: bool = False

    @property
    def source_key(self) -> str:
        return next(iter(self.columns))

    @property
    def wire_columns(self) -> dict[str, DataType]:
        return {
            name: _WIRE_TYPES.get(data_type, data_type)
            for name, data_type in self.columns.items()
        }

    @property
    def bronze_schema(self) -> StructType:
        return schema_of(
            **self.wire_columns,
            cdc_operation=STRING,
            cdc_timestamp=BIGINT,
            cdc_offset=BIGINT,
        )

    @property
    def change_schema(self) -> StructType:
        """Schema of the cleaned CDC records that are merged into the silver table."""
        return schema_of(
            **self.columns,
            is_deleted=BOOLEAN,
            cdc_timestamp=BIGINT,
            cdc_offset=BIGINT,
            cdc_priority=INT,
        )


_SOURCE_TABLES = (
    SourceTable(
        "person",
        dict(
            id=BIGINT,
            name=STRING,
            gender=STRING,
            birthday=DATE,
            country=STRING,
            city=STRING,
            is_blocked=BOOLEAN,
            create_time=TIMESTAMP,
            update_time=TIMESTAMP,
        ),
        keeps_history=True,
    ),
    SourceTable(
        "account",
        dict(
            id=BIGINT,
            owner_id=BIGINT,
            branch_id=BIGINT,
            account_type=STRING,
            currency_code=STRING,
            balance=DOUBLE,
            nickname=STRING,
            phone_number=STRING,
            email=STRING,
            create_time=TIMESTAMP,
            update_time=TIMESTAMP,
            is_blocked=BOOLEAN,
            account_level=STRING,
        ),
        keeps_history=True,
    ),
    SourceTable(
        "loan_account",
        dict(
            id=BIGINT,
            account_id=BIGINT,
            currency_code=STRING,
            amount=DOUBLE,
            interest_rate=DOUBLE,
            term_months=INT,
            start_date=DATE,
            end_date=DATE,
            status=STRING,
            remaining_balance=DOUBLE,
        ),
        keeps_history=True,
    ),
    SourceTable(
        "device",
        dict(
            id=BIGINT,
            device_fingerprint=STRING,
            device_model=STRING,
            os_version=STRING,
            is_trusted=BOOLEAN,
        ),
        silver_key="device_fingerprint",
    ),
    SourceTable(
        "branch", dict(id=BIGINT, branch_name=STRING, city=STRING, open_date=DATE)
    ),
    SourceTable("currency", dict(code=STRING, name=STRING), silver_key="code"),
    SourceTable("channel", dict(id=BIGINT, channel_code=STRING, description=STRING)),
    SourceTable("merchant", dict(id=BIGINT, name=STRING, category=STRING)),
    SourceTable(
        "transfer",
        dict(
            id=BIGINT,
            txn_time=TIMESTAMP,
            create_time=TIMESTAMP,
            from_account_id=BIGINT,
            to_account_id=BIGINT,
            merchant_id=BIGINT,
            amount=DOUBLE,
            currency_code=STRING,
            channel_id=BIGINT,
            comment=STRING,
            status=STRING,
        ),
    ),
    SourceTable(
        "loan_payment",
        dict(
            id=BIGINT,
            loan_id=BIGINT,
            amount=DOUBLE,
            payment_date=TIMESTAMP,
            late_days=INT,
        ),
    ),
    SourceTable(
        "exchange_rate",
        dict(
            id=BIGINT,
            from_currency=STRING,
            to_currency=STRING,
            rate=DOUBLE,
            effective_date=DATE,
        ),
    ),
    SourceTable(
        "sign_in",
        dict(
            id=BIGINT,
            account_id=BIGINT,
            device_id=BIGINT,
            sign_in_time=TIMESTAMP,
            ip_address=STRING,
            location_city=STRING,
            status=STRING,
        ),
    ),
)

TABLES = {table.name: table for table in _SOURCE_TABLES}
FACTS = ("transfer", "loan_payment", "exchange_rate", "sign_in")
DIMENSIONS = tuple(name for name in TABLES if name not in FACTS)
HISTORY_TABLES = tuple(name for name, table in TABLES.items() if table.keeps_history)

# Child table -> foreign key column -> parent table.
FOREIGN_KEYS = {
    "account": {"owner_id": "person", "branch_id": "branch"},
    "loan_account": {"account_id": "account"},
    "transfer": {
        "from_account_id": "account",
        "to_account_id": "account",
        "merchant_id": "merchant",
        "channel_id": "channel",
    },
    "sign_in": {"account_id": "account", "device_id": "device"},
    "loan_payment": {"loan_id": "loan_account"},
}

# Table -> currency code columns.
CURRENCY_COLUMNS = {
    "account": ("currency_code",),
    "loan_account": ("currency_code",),
    "transfer": ("currency_code",),
    "exchange_rate": ("from_currency", "to_currency"),
}

# Columns with a unique constraint in the source, other than the primary key.
NATURAL_KEYS = {
    "channel": ("channel_code",),
    "device": ("device_fingerprint",),
    "exchange_rate": ("from_currency", "to_currency", "effective_date"),
}
