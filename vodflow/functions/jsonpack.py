"""Packing rows as JSON text, and reading text that must be one JSON object."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F, types as T


def json_of(columns: Sequence[str]) -> Column:
    """A JSON object of the named columns, in the given order.

    NULL values are omitted, empty strings kept; nested structs become nested objects.
    """
    return F.to_json(F.struct(*[F.col(c) for c in columns]))


_END = "__end"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def one_object(text: Column, schema: T.StructType) -> Column:
    """An array of one element: ``text`` parsed with ``schema``, or NULL unless it is exactly one valid JSON object.

    The text is parsed once, as the first element of an array that a marker object closes. Text
    after the object, a second object, a stray bracket or a truncated object all misplace the marker. It holds
    a hash of the whole text, so that the text can't bring a marker of its own.
    """
    mark = F.xxhash64(text).cast("string")
    marked = T.ArrayType(T.StructType([*schema.fields, T.StructField(_END, T.StringType())]))
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"'), mark, F.lit('"}]')), marked, _STRICT)
    whole = lambda a: F.when((F.size(a) == 2) & (F.get(a, F.lit(1))[_END] == mark), F.get(a, F.lit(0)))
    return F.transform(F.array(parsed), whole)
