"""Decoding JSON trade values with lenient types and strict field names.

A value decodes when it begins with one JSON object (after optional white space;
text after the object is ignored), uses only the six trade fields (a repeated
field keeps its last value) and every field has an acceptable type:

* ``qty`` and ``tsEpochMillis``: a number or a numeric string, truncated toward
  zero;
* ``symbol``: a string or a number (which becomes its text);
* ``side``: any scalar, kept as text;
* ``price``: a number or a numeric string (``"NaN"`` included);
* ``aggressor``: a boolean, a number (non-zero is true) or ``"true"``/``"false"``.

Missing or null fields default to qty 0, price 0.0, aggressor false and side
null; a missing ``tsEpochMillis`` falls back to the record timestamp; a missing
symbol rejects the record.  Objects or arrays in any field reject the record.

Everything here is a JVM-side expression: the JSON is parsed once per record into
VARIANT fields, whose exact JSON types drive the rules above.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfold.config import TRADE_FIELDS

_CORRUPT = "_corrupt"

# Parse each trade field as VARIANT so its JSON type stays visible.
_PARSE_SCHEMA = T.StructType(
    [T.StructField(name, T.VariantType()) for name in TRADE_FIELDS]
    + [T.StructField(_CORRUPT, T.StringType())]
)

# Strict JSON: no single quotes, no NaN tokens; malformed text lands in _CORRUPT.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# Largest epoch-millisecond magnitude a timestamp (microseconds in a long) holds.
MAX_EPOCH_MILLIS = (2**63 - 1) // 1000

# Reasons a record is set aside, in the order they are tested.
NULL_VALUE = "null_value"
NOT_JSON = "not_json"
UNKNOWN_FIELD = "unknown_field"
BAD_TYPE = "bad_type"
NO_SYMBOL = "no_symbol"
REASONS = (NULL_VALUE, NOT_JSON, UNKNOWN_FIELD, BAD_TYPE, NO_SYMBOL)


def parse_value(value: Column) -> Column:
    """Parse a JSON value into a struct of six VARIANT fields plus a corrupt marker."""
    return F.from_json(value, _PARSE_SCHEMA, STRICT_JSON)


def kind_columns(parsed: Column) -> dict[str, Column]:
    """JSON type name of each parsed trade field (null when the field is absent).

    Materialise these once per record (an earlier ``select``): every rule below
    tests them several times.
    """
    return {name: F.schema_of_variant(parsed[name]) for name in TRADE_FIELDS}


class _Field:
    """Type tests and conversions for one VARIANT trade field of known kind."""

    def __init__(self, v: Column, kind: Column):
        self.v = v
        self.kind = kind

    @property
    def missing(self) -> Column:
        """Absent from the object, or JSON null."""
        return self.kind.isNull() | (self.kind == F.lit("VOID"))

    @property
    def is_string(self) -> Column:
        return self.kind == F.lit("STRING")

    @property
    def is_bool(self) -> Column:
        return self.kind == F.lit("BOOLEAN")

    @property
    def is_number(self) -> Column:
        return self.kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | (
            self.kind.startswith("DECIMAL")
        )

    @property
    def text(self) -> Column:
        return F.try_variant_get(self.v, "$", "string")

    def as_long(self) -> Column:
        """Number or numeric string truncated toward zero; null when not convertible."""
        from_number = F.try_variant_get(self.v, "$", "bigint")
        from_text = self.text.try_cast("decimal(38,18)").try_cast("bigint")
        return F.when(self.is_number, from_number).when(self.is_string, from_text)

    def as_double(self) -> Column:
        from_number = F.try_variant_get(self.v, "$", "double")
        from_text = self.text.try_cast("double")
        return F.when(self.is_number, from_number).when(self.is_string, from_text)

    def as_bool(self) -> Column:
        lowered = F.lower(self.text)
        return (
            F.when(self.is_bool, F.try_variant_get(self.v, "$", "boolean"))
            .when(self.is_number, F.try_variant_get(self.v, "$", "double") != F.lit(0.0))
            .when(self.is_string & lowered.isin("true", "false"), lowered == F.lit("true"))
        )


# A leading object whose fields are no objects; repeats are possessive, so they need no stack.
_FLAT_OBJECT = r'^\s*\{(?:[^"}]|"(?:[^"\\]|\\.)*+")*+\}'


def object_keys(value: Column) -> Column:
    """Field names of the leading JSON object, repeats included."""
    return F.json_object_keys(value)


def typed_columns(parsed: Column, kinds: dict[str, Column]) -> dict[str, Column]:
    """Converted field values: ``<field>`` (null when absent or not convertible).

    ``kinds`` are the materialised ``kind_columns``.
    """
    f = {name: _Field(parsed[name], kinds[name]) for name in TRADE_FIELDS}
    ts_ms = f["tsEpochMillis"].as_long()
    return {
        # A time outside the timestamp range cannot be a trade time.
        "tsEpochMillis": F.when(ts_ms.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), ts_ms),
        "symbol": F.when(f["symbol"].is_string | f["symbol"].is_number, f["symbol"].text),
        "side": F.when(
            f["side"].is_string | f["side"].is_number | f["side"].is_bool, f["side"].text
        ),
        "qty": f["qty"].as_long(),
        "price": f["price"].as_double(),
        "aggressor": f["aggressor"].as_bool(),
    }


def decode_columns(
    value: Column,
    parsed: Column,
    unknown: Column,
    kinds: dict[str, Column],
    typed: dict[str, Column],
    record_ts: Column,
) -> dict[str, Column]:
    """Decoded trade fields and the rejection reason from materialised parts.

    ``parsed`` is ``parse_value(value)``, ``unknown`` tells whether the object
    has a field outside the six, ``kinds`` are ``kind_columns(parsed)`` and
    ``typed`` are ``typed_columns(parsed, kinds)``, each materialised by an
    earlier ``select`` so every record is parsed and type-tested once.  Returns
    ``ts``, ``payload_ts`` (the payload's own time, null when it has none),
    ``symbol``, ``side``, ``qty``, ``price``, ``aggressor`` and ``reason`` (null
    when the record decodes).
    """

    def missing(name: str) -> Column:
        return kinds[name].isNull() | (kinds[name] == F.lit("VOID"))

    # A present field that did not convert has the wrong type.
    bad_type = F.lit(False)
    for name in TRADE_FIELDS:
        bad_type = bad_type | (~missing(name) & typed[name].isNull())

    reason = (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(parsed.isNull() | parsed[_CORRUPT].isNotNull(), F.lit(NOT_JSON))
        .when(unknown, F.lit(UNKNOWN_FIELD))
        .when(bad_type, F.lit(BAD_TYPE))
        .when(missing("symbol"), F.lit(NO_SYMBOL))
    )
    # A number other than an integer keeps the digits that the record has; the last
    # of repeated fields counts, as it does for the parser, and text after the object doesn't.
    document = F.regexp_extract(value, _FLAT_OBJECT, 0)
    written = F.element_at(F.regexp_extract_all(document, F.lit(r'"symbol"\s*:\s*(-?[0-9][0-9.eE+-]*)')), -1)
    respelled = kinds["symbol"].isin("DOUBLE", "FLOAT") | kinds["symbol"].startswith("DECIMAL")
    symbol = F.when(respelled, F.coalesce(written, typed["symbol"])).otherwise(typed["symbol"])
    payload_ts = F.timestamp_millis(typed["tsEpochMillis"])
    return {
        "ts": F.coalesce(payload_ts, record_ts),
        "payload_ts": payload_ts,
        "symbol": symbol,
        "side": typed["side"],
        "qty": F.coalesce(typed["qty"], F.lit(0).cast("bigint")),
        "price": F.coalesce(typed["price"], F.lit(0.0)),
        "aggressor": F.coalesce(typed["aggressor"], F.lit(False)),
        "reason": reason,
    }


def has_unknown_field(keys: Column) -> Column:
    """True when the object has a field outside the six trade fields."""
    return F.size(F.array_except(keys, F.array(*[F.lit(n) for n in TRADE_FIELDS]))) > 0
