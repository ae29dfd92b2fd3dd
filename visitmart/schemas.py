"""Declared source schemas, and validation that fails a job on schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

BUY = "buy"
VIEW = "view"
BUY_VIEW_TYPES = (BUY, VIEW)


def _build_schema(**fields: str | DataType) -> StructType:
    schema = StructType()
    for name, data_type in fields.items():
        schema.add(name, data_type)
    return schema


_EVENT_FIELDS = {
    "event_type": "string",
    "category": "string",
    "item_id": "string",
    "item_price": "integer",
    "uid": "string",
}

# Timestamps are epoch milliseconds. Batch producers send them quoted or unquoted, so batch schemas use strings.
SHOP_EVENT = _build_schema(**_EVENT_FIELDS, timestamp="long")
BATCH_EVENT = _build_schema(**_EVENT_FIELDS, timestamp="string")
DATED_EVENT = _build_schema(**_EVENT_FIELDS, timestamp="string", date="string")
SHOP_DOCUMENT = _build_schema(
    doc_id="long",
    uid="string",
    event_type="string",
    category="string",
    item_id="string",
    item_price="integer",
    timestamp="long",
)
CLIENT_PROFILE = _build_schema(uid="string", gender="string", age="integer")
UID_LIST = _build_schema(uid="string")
DOMAIN_CATEGORY = _build_schema(domain="string", category="string")
WEBLOG = _build_schema(
    uid="string", visits=ArrayType(_build_schema(timestamp="long", url="string"))
)
WEBLOG_LINE = _build_schema(line_id="long", line="string")
MESSAGE = _build_schema(
    msg_partition="long", msg_offset="long", arrived_at="timestamp", value="binary"
)

MART_SOURCES = {
    "client_profiles": CLIENT_PROFILE,
    "shop_visits": SHOP_EVENT,
    "weblogs": WEBLOG,
    "domain_categories": DOMAIN_CATEGORY,
}
TABLES = {
    **MART_SOURCES,
    "weblog_lines": WEBLOG_LINE,
    "batch_messages": MESSAGE,
    "stream_messages": MESSAGE,
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source or has the wrong type."""


def _is_compatible_type(actual: DataType, declared: DataType) -> bool:
    """Compare types, ignoring nullability, field order and extra nested fields."""
    if isinstance(declared, StructType):
        return isinstance(actual, StructType) and all(
            field.name in actual.names
            and _is_compatible_type(actual[field.name].dataType, field.dataType)
            for field in declared
        )
    if isinstance(declared, ArrayType):
        return isinstance(actual, ArrayType) and _is_compatible_type(
            actual.elementType, declared.elementType
        )
    return actual == declared


def column_statuses(actual: StructType, declared: StructType) -> dict[str, str]:
    """Classify each declared or actual column as ``ok``, ``missing``, ``wrong_type`` or ``undeclared``."""
    statuses = dict.fromkeys(actual.names, "undeclared")
    for field in declared:
        if field.name not in actual.names:
            statuses[field.name] = "missing"
        elif _is_compatible_type(actual[field.name].dataType, field.dataType):
            statuses[field.name] = "ok"
        else:
            statuses[field.name] = "wrong_type"
    return statuses


def check_schema(df: DataFrame, declared_schema: StructType, source: str) -> DataFrame:
    """Return ``df`` if it has every declared column with the declared type, else raise :class:`SchemaMismatch`."""
    statuses = column_statuses(df.schema, declared_schema)
    errors = [
        f"{name}: {status}"
        for name, status in statuses.items()
        if status in ("missing", "wrong_type")
    ]
    if errors:
        raise SchemaMismatch(
            f"{source} does not match its declared schema ({', '.join(errors)})"
        )
    return df
