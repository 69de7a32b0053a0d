"""JSON checks of landed feed payloads, as Variant expressions evaluated inside each row.

A payload is decoded once into a Variant (null for broken text or an
object holding a key twice). The top-level shape, each element's kind and
each field's JSON type are read from the Variant, so a string ``"7"``, a
decimal ``7.0`` and a boolean never pass as integers. The Variant stores an
integer-valued decimal such as ``7.0`` as a scale-0 decimal; where that
matters (telling ``7.0`` from a 20-digit integer, and rendering an element
back as text), the element's original text from ``from_json(..., array<string>)``
is used instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fields of a post record as the feed sends them, with the JSON type each must have.
POST_FIELDS = [("id", "integer"), ("userId", "integer"), ("title", "string"), ("body", "string")]

# Largest id and userId the posts table can hold (a 32-bit signed integer).
MAX_KEY = 2147483647

# Plain JSON only, with strings and numbers of any length. Nesting stays at the parser's limit of 1,000
# levels: text that goes much deeper exhausts the stack and ends the executor.
_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1),
            "maxNumLen": str(2**31 - 1)}

_END = "end of payload"
_NUMBER = r"^(BIGINT|DECIMAL|DOUBLE|FLOAT)"
_INT_TEXT = r"^-?[0-9]+$"


def parse(payload: Column) -> Column:
    """The payload as a Variant; null when it is not valid JSON.

    The parser stops after the first complete value and ignores what follows. So
    the payload is put into an array before a marker: only if it is one whole
    value does the marker come second.
    """
    pair = F.from_json(F.concat(F.lit("["), payload, F.lit(f',"{_END}"]')), "variant", _OPTIONS)
    whole = F.try_variant_get(pair, "$[1]", "string") == _END
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def as_array(doc: Column) -> Column:
    """``array<variant>`` when the document is a JSON array, else null."""
    return F.try_variant_get(doc, "$", "array<variant>")


def raw_elements(payload: Column) -> Column:
    """The top-level elements as JSON text (numbers keep their written form)."""
    return F.from_json(payload, "array<string>", _OPTIONS)


def payload_error(http_status: Column, payload: Column, doc: Column, arr: Column) -> Column:
    """Why a landed payload is unusable: fetch_failed, invalid_json or not_a_list; null if it is an array."""
    return (F.when((http_status != 200) | http_status.isNull() | payload.isNull(), F.lit("fetch_failed"))
            .when(doc.isNull(), F.lit("invalid_json"))
            .when(arr.isNull(), F.lit("not_a_list")))


def kind(e: Column) -> Column:
    """The Variant type name of a value: BIGINT, STRING, OBJECT<...>, VOID (JSON null), ..."""
    return F.schema_of_variant(e)


def is_object(e: Column) -> Column:
    return kind(e).startswith("OBJECT")


def field(e: Column, name: str) -> Column:
    """The field as a Variant; SQL null when absent, a Variant null when JSON null."""
    return F.try_variant_get(e, f"$.{name}", "variant")


def field_types(raw: Column) -> Column:
    """``array<struct<field, type>>``: the JSON type of each field of an object, as written; null if it is none.

    Types are array, boolean, integer, null, number, object and string.
    """
    values, texts = (F.from_json(raw, f"map<string,{kind}>", _OPTIONS) for kind in ("variant", "string"))

    def json_type(name: Column, value: Column) -> Column:
        t = kind(value)
        whole = (t == "BIGINT") | F.coalesce(F.element_at(texts, name).rlike(_INT_TEXT), F.lit(False))
        return (F.when(t.isNull() | (t == "VOID"), "null").when(t == "STRING", "string").when(t == "BOOLEAN", "boolean")
                .when(t.startswith("OBJECT"), "object").when(t.startswith("ARRAY"), "array")
                .when(whole, "integer").otherwise("number"))

    return F.transform(F.map_entries(values), lambda e: F.struct(
        e["key"].alias("field"), json_type(e["key"], e["value"]).alias("type")))


def is_key(value: Column) -> Column:
    """True when a field value is a JSON integer from 1 to MAX_KEY."""
    n = F.try_variant_get(value, "$", "bigint")
    return (kind(value) == "BIGINT") & n.between(1, MAX_KEY)


def record_errors(e: Column, raw: Column) -> Column:
    """Every broken rule of one element except duplicates, sorted; empty when the element is valid."""
    obj = is_object(e)
    labels = []
    for name, want in POST_FIELDS:
        value = field(e, name)
        t = kind(value)
        present = value.isNotNull() & (t != "VOID")
        if want == "integer":
            text = F.get_json_object(raw, f"$.{name}")
            integer = (t == "BIGINT") | (t.rlike(_NUMBER) & F.coalesce(text.rlike(_INT_TEXT), F.lit(False)))
            in_range = (t == "BIGINT") & F.try_variant_get(value, "$", "bigint").between(1, MAX_KEY)
            labels += [
                F.when(obj & value.isNull(), F.lit(f"missing_{name}")),
                F.when(obj & (t == "VOID"), F.lit(f"null_{name}")),
                F.when(obj & present & ~integer, F.lit(f"type_{name}")),
                F.when(obj & present & integer & ~F.coalesce(in_range, F.lit(False)), F.lit(f"range_{name}")),
            ]
        else:
            labels += [
                F.when(obj & value.isNull(), F.lit(f"missing_{name}")),
                F.when(obj & (t == "VOID"), F.lit(f"null_{name}")),
                F.when(obj & present & (t != "STRING"), F.lit(f"type_{name}")),
            ]
    labels.append(F.when(~obj, F.lit("not_object")))
    return F.array_sort(F.array_compact(F.array(*labels)))


def integer_id_key(e: Column, raw: Column) -> Column:
    """Text of the id for duplicate checks: any JSON integer (also beyond 64 bits), else null.

    A non-object element has no ``id`` field, so its key is null.
    """
    value = field(e, "id")
    t = kind(value)
    text = F.get_json_object(raw, "$.id")
    integer = (t == "BIGINT") | (t.rlike(_NUMBER) & F.coalesce(text.rlike(_INT_TEXT), F.lit(False)))
    return F.when(integer, text)


def record_text(e: Column, raw: Column) -> Column:
    """The element as JSON text that parses to the same value (7, 7.0 and "7" stay distinct)."""
    t = kind(e)
    return (F.when(e.isNull() | (t == "VOID"), F.lit("null"))
            .when(t == "STRING", F.to_json(e))
            .otherwise(raw))
