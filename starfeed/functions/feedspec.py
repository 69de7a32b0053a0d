"""Describe the records of a JSON feed: their fields, key and compared fields.

The description drives the whole ingest: which records are valid, how they
become typed rows, and when a stored row counts as changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfeed.functions import feedjson as J

SPARK_TYPES = {"integer": T.IntegerType(), "string": T.StringType(), "strings": T.ArrayType(T.StringType())}

JSON_TYPES = {"integer": "integer", "string": "string", "strings": "array"}


@dataclass(frozen=True)
class Field:
    """One field: its JSON name, the output column, and its type: ``integer`` (1 to 2147483647),
    ``string`` or ``strings`` (an array of strings). A field that is not required may be absent or null."""

    name: str
    column: str
    type: str
    required: bool = True

    def is_valid(self, e: Column) -> Column:
        value = J.field(e, self.name)
        if self.type == "integer":
            fits = J.is_key(value)
        elif self.type == "string":
            fits = J.kind(value) == "STRING"
        else:
            fits = F.forall(F.try_variant_get(value, "$", "array<variant>"),
                            lambda item: F.coalesce(J.kind(item) == "STRING", F.lit(False)))
        fits = F.coalesce(fits, F.lit(False))
        return fits if self.required else fits | value.isNull() | (J.kind(value) == "VOID")

    def allows(self, types: Column) -> Column:
        """True when records whose values of this field have exactly these JSON types (sorted) can all be valid."""
        own = JSON_TYPES[self.type]
        return types == F.array(F.lit(own)) if self.required else F.forall(types, lambda t: t.isin(own, "null"))


@dataclass(frozen=True)
class FeedSpec:
    """The fields of a record, the column of its key, and the columns whose change counts as an update."""

    fields: tuple[Field, ...]
    key: str
    compared: tuple[str, ...]

    def __post_init__(self):
        columns = {f.column: f for f in self.fields}
        unknown = {self.key, *self.compared} - set(columns)
        if unknown or len(columns) < len(self.fields):
            raise ValueError(f"columns must be distinct and include the key and the compared ones: {sorted(unknown)}")
        if columns[self.key].type != "integer" or not columns[self.key].required:
            raise ValueError("the key must be a required integer")

    @property
    def values(self) -> list[str]:
        return [f.column for f in self.fields if f.column != self.key]

    def is_valid(self, e: Column) -> Column:
        """True when an element is an object whose fields all have their type."""
        valid = J.is_object(e)
        for field in self.fields:
            valid = valid & field.is_valid(e)
        return valid

    def key_text(self, e: Column) -> Column:
        """The key of a valid element as text."""
        return F.to_json(J.field(e, next(f.name for f in self.fields if f.column == self.key)))

    def typed(self, e: Column) -> list[Column]:
        """The columns of a valid element."""
        return [F.variant_get(e, f"$.{f.name}", SPARK_TYPES[f.type].simpleString()).alias(f.column) for f in self.fields]

    def table_schema(self) -> T.StructType:
        """The columns of the stored table."""
        times = [T.StructField("ingested_at", T.TimestampType()), T.StructField("updated_at", T.TimestampType())]
        return T.StructType([T.StructField(f.column, SPARK_TYPES[f.type]) for f in self.fields] + times)


POSTS = FeedSpec((Field("id", "id", "integer"), Field("userId", "user_id", "integer"), Field("title", "title", "string"),
                  Field("body", "body", "string")), key="id", compared=("title", "body"))

TAGGED_TITLES = FeedSpec((Field("id", "id", "integer"), Field("userId", "author_id", "integer"),
                          Field("title", "title", "string"), Field("tags", "tags", "strings", required=False)),
                         key="id", compared=("author_id", "title", "tags"))
