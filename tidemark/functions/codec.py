"""JSON codecs for key and value records, as Spark column expressions.

Records travel as UTF-8 JSON: the key is ``{"product": ...}``, a stock value
``{"product", "checkedAt" (epoch milliseconds), "quantity"}``, an order or
projection value ``{"product", "quantity"}``. A null value is a tombstone.

Decoding is strict. Every field is required and must have its JSON type: the
product a JSON string (checked through a VARIANT, since Spark's string
conversion would accept any token), ``checkedAt`` a JSON integer and
``quantity`` a JSON number (a number sent as a string is rejected, ``NaN``
included). White space, field order and escapes do not matter. Broken JSON,
single quotes, empty bytes, the text ``null``, anything after the object,
bytes that are not UTF-8 and numbers out of range are malformed, which is kept
apart from a tombstone by testing the raw bytes for null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark import schemas as S

_STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}

# Field of the mark that follows a record's text while it is parsed.
END = "$end"

KEY_WIRE = "product: variant"
STOCK_WIRE = "product: variant, checkedAt: bigint, quantity: double"
ORDER_WIRE = "product: variant, quantity: double"

# Epoch milliseconds of the years 1 to 9999, the range of a timestamp.
_FIRST_MS, _LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def parse_json(raw: Column, fields: str) -> Column:
    """The JSON values in ``raw`` as an array of structs; a record that is one object gives it and an end mark.

    The text is read as the inside of an array that a mark closes. A second
    value, a stray brace or other trailing text then breaks the array or comes
    before the mark, and text that closes the array itself leaves the mark
    outside. The mark holds the text's checksum, which no text can foresee.
    Parse once and pass the result to a ``read_*`` function.
    """
    text = raw.cast("string")
    end = F.concat(F.lit(f',{{"{END}":'), F.xxhash64(text).cast("string"), F.lit("}]"))
    return F.from_json(F.concat(F.lit("["), text, end), f"array<struct<{fields}, `{END}`: bigint>>", _STRICT)


def _single(parsed: Column, raw: Column) -> Column:
    """The only value of a parsed record, null if there is none or more, or if the bytes are not UTF-8."""
    text = raw.cast("string")
    closed = F.get(parsed, F.lit(1))[END] == F.xxhash64(text)
    return F.when((F.size(parsed) == 2) & closed & F.is_valid_utf8(text), F.get(parsed, F.lit(0)))


def _json_string(v: Column) -> tuple[Column, Column]:
    """(is a JSON string, its text) for a VARIANT field."""
    ok = F.coalesce(F.schema_of_variant(v) == F.lit("STRING"), F.lit(False))
    return ok, F.when(ok, F.variant_get(v, "$", "string"))


def _finite(quantity: Column) -> Column:
    """A number too large for a double arrives as infinity and would spoil every sum."""
    return quantity.isNotNull() & (F.abs(quantity) < F.lit(float("inf")))


def _checked_at(ms: Column) -> Column:
    """The timestamp of epoch milliseconds, null outside the range of timestamps."""
    return F.timestamp_millis(F.when(ms.between(_FIRST_MS, _LAST_MS), ms))


def read_key(parsed: Column, raw: Column) -> Column:
    """struct(ok, product) of a parsed key record; ``ok`` is false for a malformed key."""
    ok, product = _json_string(_single(parsed, raw)["product"])
    return F.struct(ok.alias("ok"), product.alias("product"))


def read_stock(parsed: Column, raw: Column) -> Column:
    """struct(ok, product, checkedAt, quantity) of a parsed stock value; null bytes give ok = false."""
    j = _single(parsed, raw)
    pok, product = _json_string(j["product"])
    checked_at = _checked_at(j["checkedAt"])
    ok = pok & checked_at.isNotNull() & _finite(j["quantity"])
    return F.struct(
        F.coalesce(ok, F.lit(False)).alias("ok"),
        product.alias("product"),
        checked_at.alias("checkedAt"),
        j["quantity"].alias("quantity"),
    )


def read_order(parsed: Column, raw: Column) -> Column:
    """struct(ok, product, quantity) of a parsed order or projection value."""
    j = _single(parsed, raw)
    pok, product = _json_string(j["product"])
    ok = pok & _finite(j["quantity"])
    return F.struct(F.coalesce(ok, F.lit(False)).alias("ok"), product.alias("product"), j["quantity"].alias("quantity"))


WIRE_TYPES = {"string": "variant", "long": "bigint", "double": "double", "strings": "array<variant>"}


def decode_object(raw: Column, fields: dict[str, str]) -> Column:
    """Struct of the named fields of a record that is one JSON object, null if it is malformed.

    A field's type is ``string``, ``long``, ``double`` (finite) or ``strings``
    (a list without nulls). Every field must be present and of its type.
    """
    return read_object(parse_json(raw, object_wire(fields)), raw, fields)


def object_wire(fields: dict[str, str]) -> str:
    """The fields of :func:`decode_object` as ``parse_json`` takes them."""
    return ", ".join(f"{name}: {WIRE_TYPES[kind]}" for name, kind in fields.items())


def read_object(parsed: Column, raw: Column, fields: dict[str, str]) -> Column:
    """:func:`decode_object` of a record already parsed."""
    j = _single(parsed, raw)
    ok, values = j.isNotNull(), []
    for name, kind in fields.items():
        value = j[name]
        if kind == "string":
            fits, value = _json_string(value)
        elif kind == "strings":
            fits = value.isNotNull() & F.forall(value, lambda v: _json_string(v)[0])
            value = F.transform(value, lambda v: _json_string(v)[1])
        else:
            fits = _finite(value) if kind == "double" else value.isNotNull()
        ok &= F.coalesce(fits, F.lit(False))
        values.append(value.alias(name))
    return F.when(ok, F.struct(*values))


def decode_key(raw: Column) -> Column:
    """struct(ok, product) of a key record."""
    return read_key(parse_json(raw, KEY_WIRE), raw)


def decode_stock(raw: Column) -> Column:
    """struct(ok, product, checkedAt, quantity) of a stock value."""
    return read_stock(parse_json(raw, STOCK_WIRE), raw)


def decode_order(raw: Column) -> Column:
    """struct(ok, product, quantity) of an order or projection value."""
    return read_order(parse_json(raw, ORDER_WIRE), raw)


# A JSON number and a UTC time to the second, as the whole text of a string.
_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_UTC_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def _repaired_quantity(v: Column) -> Column:
    """The number in a VARIANT field, also where it was sent as a string; null if there is none."""
    is_text, text = _json_string(v)
    number = F.schema_of_variant(v).rlike("^(BIGINT|DOUBLE|DECIMAL)")
    quantity = F.when(is_text & text.rlike(_NUMBER), text.try_cast("double")).when(number, F.try_variant_get(v, "$", "double"))
    return F.when(_finite(quantity), quantity)


def _repaired_time(v: Column) -> Column:
    """The time in a VARIANT field of epoch milliseconds, also where it was sent as a UTC time."""
    is_text, text = _json_string(v)
    named = F.try_to_timestamp(F.when(is_text & text.rlike(_UTC_TIME), text), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    whole = F.schema_of_variant(v) == F.lit("BIGINT")
    return F.coalesce(_checked_at(F.unix_millis(named)), _checked_at(F.when(whole, F.try_variant_get(v, "$", "long"))))


def repair_order(raw: Column) -> Column:
    """struct(product, quantity) of an order value whose quantity may be a string; null if it has another fault."""
    j = _single(parse_json(raw, "product: variant, quantity: variant"), raw)
    (ok, product), quantity = _json_string(j["product"]), _repaired_quantity(j["quantity"])
    return F.when(ok & quantity.isNotNull(), F.struct(product.alias("product"), quantity.alias("quantity")))


def repair_stock(raw: Column) -> Column:
    """struct(product, checkedAt, quantity) of a stock value whose number or time may be a string, else null."""
    j = _single(parse_json(raw, "product: variant, checkedAt: variant, quantity: variant"), raw)
    (ok, product), at, quantity = _json_string(j["product"]), _repaired_time(j["checkedAt"]), _repaired_quantity(j["quantity"])
    fields = F.struct(product.alias("product"), at.alias("checkedAt"), quantity.alias("quantity"))
    return F.when(ok & at.isNotNull() & quantity.isNotNull(), fields)


def encode_key(product: Column) -> Column:
    """UTF-8 JSON bytes of the key record; null stays null."""
    return F.when(product.isNotNull(), F.to_json(F.struct(product.alias("product"))).cast("binary"))


def _stock_json_struct(stock: Column) -> Column:
    return F.struct(
        stock["product"].alias("product"),
        F.unix_millis(stock["checkedAt"]).alias("checkedAt"),
        stock["quantity"].alias("quantity"),
    )


def encode_stock(stock: Column) -> Column:
    """UTF-8 JSON bytes of a stock value (``checkedAt`` as epoch ms); a null struct stays null."""
    return F.when(stock.isNotNull(), F.to_json(_stock_json_struct(stock)).cast("binary"))


def encode_order(order: Column) -> Column:
    """UTF-8 JSON bytes of an order or projection value; a null struct stays null."""
    return F.when(
        order.isNotNull(),
        F.to_json(F.struct(order["product"].alias("product"), order["quantity"].alias("quantity"))).cast("binary"),
    )


def encode_envelope(stock: Column, order: Column) -> Column:
    """JSON text ``{"stock": {...} | null, "order": {...} | null}``."""
    s = F.when(stock.isNotNull(), _stock_json_struct(stock))
    o = F.when(order.isNotNull(), F.struct(order["product"].alias("product"), order["quantity"].alias("quantity")))
    return F.to_json(F.struct(s.alias("stock"), o.alias("order")), {"ignoreNullFields": "false"})


ENVELOPE_WIRE = f"stock: struct<{STOCK_WIRE}>, order: struct<{ORDER_WIRE}>"


def decode_envelope(text: Column) -> Column:
    """struct(ok, stock, order) of an envelope; a present half must have all its fields."""
    j = _single(parse_json(text, ENVELOPE_WIRE), text)
    s, o = j["stock"], j["order"]
    sok, sp = _json_string(s["product"])
    ook, op = _json_string(o["product"])
    stock_ok = s.isNull() | (sok & _checked_at(s["checkedAt"]).isNotNull() & _finite(s["quantity"]))
    order_ok = o.isNull() | (ook & _finite(o["quantity"]))
    stock = F.when(
        s.isNotNull(),
        F.struct(sp.alias("product"), _checked_at(s["checkedAt"]).alias("checkedAt"), s["quantity"].alias("quantity")),
    ).cast(S.STOCK)
    order = F.when(o.isNotNull(), F.struct(op.alias("product"), o["quantity"].alias("quantity"))).cast(S.ORDER)
    ok = j.isNotNull() & stock_ok & order_ok
    return F.struct(F.coalesce(ok, F.lit(False)).alias("ok"), stock.alias("stock"), order.alias("order"))
