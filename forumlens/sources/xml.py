"""Reading the forum's XML archive files.

An archive file holds one empty element per record, with an attribute for each filled column.
A ``<`` never stands inside an attribute, so the file is read as text that ends at each
``<``: every piece is one tag, and Spark splits large files anywhere.  Attributes are then
taken apart by expressions, which unlike XML parsers set no limit to their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructType, TimestampNTZType

from forumlens.functions.dates import parse_timestamp

_ATTRIBUTE = r"""[^\s=]+\s*=\s*(?:"[^"]*+"|'[^']*+')"""
_KNOWN = {"lt;": "<", "gt;": ">", "#xA;": "\n", "quot;": '"', "amp;": "&", "#xD;": "\r", "apos;": "'"}


def _character(number: Column) -> Column:
    """The character of a code point written as ``10`` or ``xA``."""
    digits = F.when(F.lower(F.left(number, F.lit(1))) == "x", F.conv(F.substring(number, 2, 8), 16, 16)).otherwise(F.conv(number, 10, 16))
    return F.decode(F.unhex(F.lpad(digits, 8, "0")), "UTF-32")


def _resolve(part: Column) -> Column:
    """The text after an ``&``, with the reference that it begins with replaced."""
    cases = F
    for reference, character in _KNOWN.items():
        cases = cases.when(part.startswith(reference), F.concat(F.lit(character), F.substr(part, F.lit(len(reference) + 1))))
    number = F.substring_index(F.substr(part, F.lit(2)), ";", 1)
    return cases.when(part.startswith("#"), F.concat(_character(number), F.substr(part, F.instr(part, ";") + 1))).otherwise(
        F.concat(F.lit("&"), part))


def unescape(text: Column) -> Column:
    """Text with its XML references replaced, each once, by the characters they stand for."""
    parts = F.transform(F.split(text, "&"), lambda part, place: F.when(place == 0, part).otherwise(_resolve(part)))
    return F.when(text.contains("&"), F.array_join(parts, "")).otherwise(text)


def read_xml(spark: SparkSession, path: str | list[str], schema: StructType, element: str = "row",
             strict: bool = False) -> DataFrame:
    """Read the ``element`` records of UTF-8 XML files into a DataFrame with ``schema``.

    Columns are bound by attribute name.  A missing attribute is NULL and an empty one is
    empty text; text is otherwise unchanged, including spaces and line breaks.  Values that
    do not fit their type become NULL; with ``strict`` a date that cannot be read fails the job.
    """
    tags = spark.read.option("lineSep", "<").text(path).where(F.col("value").rlike(rf"^{element}[\s/>]"))
    pairs = F.transform(F.regexp_extract_all("value", F.lit(_ATTRIBUTE), 0), lambda pair: F.struct(
        F.trim(F.substring_index(pair, "=", 1)).alias("name"),
        F.ltrim(F.substring(pair, F.instr(pair, "=") + 1, F.length(pair))).alias("quoted")))
    found = tags.select(F.map_from_entries(pairs).alias("row"))

    def typed(name: str, kind) -> Column:
        quoted = F.col("row")[name]
        text = unescape(F.substring(quoted, F.lit(2), F.length(quoted) - 2))
        if isinstance(kind, StringType):
            return text
        if isinstance(kind, TimestampNTZType):
            return parse_timestamp(text, strict=strict, what=name)
        if isinstance(kind, BooleanType):
            return F.lower(F.trim(text)).try_cast("boolean")
        return text.try_cast(kind)

    return found.select(*(typed(field.name, field.dataType).alias(field.name) for field in schema.fields))
