"""Checking summary documents against the summary contract.

A valid document is one JSON object (only white space around it) with:
``symbol`` a string; ``interval``, if present, one of 5s/1m/5m; ``flow_color``
one of buy/sell/mixed/neutral; ``evidence``, if present, an array of strings;
``metrics`` an object with a number ``imbalance`` and optional numbers
``block_ratio`` and ``vwap_slippage_bps``; ``confidence`` a number in [0, 1].
Extra fields are allowed.  Integers are numbers; null and numeric strings are not.

The document is parsed once into a VARIANT, whose exact JSON types drive the
checks; every check is a JVM-side expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfold.config import FLOW_COLORS, INTERVAL_SECONDS, SCHEMA_ERROR
from tickfold.functions.decode import STRICT_JSON

# The fields of the contract, each of any JSON type.
_DOCUMENT_FIELDS = (
    "struct<symbol: variant, interval: variant, flow_color: variant, evidence: variant, confidence: variant, "
    "metrics: struct<imbalance: variant, block_ratio: variant, vwap_slippage_bps: variant>>"
)

_NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(v: Column) -> Column:
    k = _kind(v)
    return F.coalesce(k.isin(*_NUMBER_KINDS) | k.startswith("DECIMAL"), F.lit(False))


def _is_string(v: Column) -> Column:
    return F.coalesce(_kind(v) == F.lit("STRING"), F.lit(False))


def _is_object(v: Column) -> Column:
    return F.coalesce(_kind(v).startswith("OBJECT"), F.lit(False))


def _field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def violations(doc: Column) -> Column:
    """Readable messages for every rule a parsed document breaks (empty if none).

    ``doc`` is ``try_parse_json(body)``; a null doc means the body is not one
    JSON value.
    """
    symbol = _field(doc, "$.symbol")
    interval = _field(doc, "$.interval")
    color = _field(doc, "$.flow_color")
    evidence = _field(doc, "$.evidence")
    metrics = _field(doc, "$.metrics")
    imbalance = _field(doc, "$.metrics.imbalance")
    ratio = _field(doc, "$.metrics.block_ratio")
    slippage = _field(doc, "$.metrics.vwap_slippage_bps")
    conf = _field(doc, "$.confidence")
    conf_value = F.try_variant_get(doc, "$.confidence", "double")
    items = F.try_variant_get(doc, "$.evidence", "array<variant>")

    def present(v: Column) -> Column:
        return v.isNotNull()

    checks = [
        (doc.isNull(), "body is not a single JSON value"),
        (doc.isNotNull() & ~_is_object(doc), "body is not a JSON object"),
        (_is_object(doc) & ~present(symbol), "symbol is required"),
        (present(symbol) & ~_is_string(symbol), "symbol must be a string"),
        (
            present(interval)
            & ~(
                _is_string(interval)
                & F.coalesce(
                    F.try_variant_get(interval, "$", "string").isin(*INTERVAL_SECONDS), F.lit(False)
                )
            ),
            "interval must be one of " + ", ".join(INTERVAL_SECONDS),
        ),
        (_is_object(doc) & ~present(color), "flow_color is required"),
        (
            present(color)
            & ~(
                _is_string(color)
                & F.coalesce(F.try_variant_get(color, "$", "string").isin(*FLOW_COLORS), F.lit(False))
            ),
            "flow_color must be one of " + ", ".join(FLOW_COLORS),
        ),
        (
            present(evidence)
            & ~(
                F.coalesce(_kind(evidence).startswith("ARRAY"), F.lit(False))
                & F.coalesce(F.forall(items, lambda x: _is_string(x)), F.lit(False))
            ),
            "evidence must be an array of strings",
        ),
        (_is_object(doc) & ~present(metrics), "metrics is required"),
        (present(metrics) & ~_is_object(metrics), "metrics must be an object"),
        (_is_object(metrics) & ~present(imbalance), "metrics.imbalance is required"),
        (present(imbalance) & ~_is_number(imbalance), "metrics.imbalance must be a number"),
        (present(ratio) & ~_is_number(ratio), "metrics.block_ratio must be a number"),
        (present(slippage) & ~_is_number(slippage), "metrics.vwap_slippage_bps must be a number"),
        (_is_object(doc) & ~present(conf), "confidence is required"),
        (present(conf) & ~_is_number(conf), "confidence must be a number"),
        (
            _is_number(conf) & ~F.coalesce((conf_value >= 0) & (conf_value <= 1), F.lit(False)),
            "confidence must be between 0 and 1",
        ),
    ]
    return F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(msg)) for cond, msg in checks])
    )


def parse_document(body: Column) -> Column:
    """Parse a JSON document strictly: one value, only white space around it.

    The JSON parser stops after the first complete value, so the body is parsed
    inside ``[<body>,0]`` and inside ``{"d":<body>,"e":0}``.  Text after the body
    that closes one of them early breaks the other.  Of a repeated key the last
    value counts; a VARIANT holds no repeated keys, so such a document is read field
    by field.
    """
    in_array = F.concat(F.lit("["), body, F.lit(",0]"))
    in_object = F.concat(F.lit('{"d":'), body, F.lit(',"e":0}'))
    single = (F.size(F.from_json(in_array, "array<string>", STRICT_JSON)) == 2) & (
        F.from_json(in_object, "e int", STRICT_JSON)["e"] == 0
    )
    whole = F.try_variant_get(F.try_parse_json(in_array), "$[0]", "variant")
    by_field = F.from_json(in_object, f"d {_DOCUMENT_FIELDS}", STRICT_JSON)["d"]
    return F.when(single, F.coalesce(whole, F.try_parse_json(F.to_json(by_field))))


def error_envelope(error: Column, messages: Column, raw: Column) -> Column:
    """The JSON document that stands in for an invalid summary."""
    fields = F.struct(error.alias("error"), messages.alias("messages"), raw.alias("raw"))
    return F.to_json(fields, {"ignoreNullFields": "false"})


def validate_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add ``valid``, ``error``, ``messages`` and the error ``envelope`` to documents.

    The envelope is the error document the service answers instead of an
    invalid summary: ``{"error": ..., "messages": ..., "raw": <body>}``.
    """
    parsed = docs.select("*", parse_document(F.col(body)).alias("_doc"))
    checked = parsed.select("*", violations(F.col("_doc")).alias("_violations"))
    valid = F.size("_violations") == 0
    messages = F.array_join(F.col("_violations"), "; ")
    return checked.select(
        *docs.columns,
        valid.alias("valid"),
        F.when(~valid, F.lit(SCHEMA_ERROR)).alias("error"),
        F.when(~valid, messages).alias("messages"),
        F.when(
            ~valid,
            error_envelope(F.lit(SCHEMA_ERROR), messages, F.col(body)),
        ).alias("envelope"),
    )
