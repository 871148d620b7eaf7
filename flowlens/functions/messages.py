"""JSON encoding and decoding of broker messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.schemas import message_schema


def encode_json(fields) -> Column:
    """A JSON object holding the named columns, keys in the given order."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]))


_STRING = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""


def _nested(depth: int) -> str:
    """Pattern of an object or array that holds others up to ``depth`` levels deep."""
    inside = rf"""[^"'{{}}\[\]]++|{_STRING}"""
    pattern = rf"[{{\[](?:{inside})*+[}}\]]"
    for _ in range(depth):
        pattern = rf"[{{\[](?:{inside}|{pattern})*+[}}\]]"
    return pattern


#: A number among the values of a message's own object, with all that lies
#: between it and the number before.
_NUMBER = (rf"""(?s)((?:\A\s*\{{|\G(?!\A))(?:[^"'{{}}\[\]\d-]++|{_STRING}|{_nested(5)})*+)"""
           r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)(?=\s*[,}])")


def _numbers_as_text(text: Column) -> Column:
    """The message with its numbers in quotes: the parser would rewrite 60.50 as 60.5."""
    return F.when(text.rlike(r":\s*-?\d"), F.regexp_replace(text, _NUMBER, '$1"$2"')).otherwise(text)


def _parsed(text: Column, fields) -> Column:
    """The objects in a text, and one more that holds the text's own hash.

    The parser stops at a closing bracket and leaves the rest unread. The hash
    is the last of exactly two objects only if the text is one whole object.
    """
    end = F.concat(F.lit(f',{{"{fields[0]}":"'), F.xxhash64(text), F.lit('"}]'))
    schema = T.ArrayType(message_schema(fields))
    return F.from_json(F.concat(F.lit("["), _numbers_as_text(text), end), schema,
                       {"mode": "PERMISSIVE", "allowSingleQuotes": "true"})


def decode_json_fields(df: DataFrame, fields, value: str = "value", keep=()) -> DataFrame:
    """Decode the JSON bytes in column ``value`` into one text column per field.

    ``value`` is UTF-8 JSON. A number is kept as its text, a missing key gives
    NULL and extra keys are ignored. When the bytes are not valid UTF-8 or are
    not exactly one complete JSON object, every field is NULL; nothing
    readable before a truncation leaks through. Single-quoted names and
    strings are accepted. ``keep`` lists columns carried along. The text is
    parsed in a projection of its own, once for all fields.
    """
    keep, fields = list(keep), list(fields)
    texts = df.select(*keep, F.col(value).cast("string").alias("_text"))
    parsed = texts.select(*keep, _parsed(F.col("_text"), fields).alias("_parsed"),
                          F.xxhash64("_text").cast("string").alias("_hash"),
                          F.is_valid_utf8("_text").alias("_utf8"))
    ended = F.get("_parsed", F.lit(1))[fields[0]] == F.col("_hash")
    whole = F.col("_utf8") & (F.size("_parsed") == 2) & ended
    return parsed.select(*keep, *[F.when(whole, F.get("_parsed", F.lit(0))[f]).alias(f)
                                  for f in fields])
