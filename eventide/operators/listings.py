"""Crawl payloads as typed listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.decode import is_one_object

#: Fields of a payload by column name.
FIELDS = {"name": "name", "city": "city", "listing_url": "listingUrl", "check_in": "checkIn", "check_out": "checkOut",
          "is_available": "isAvailable", "price": "price", "crawled_at": "tsCrawled"}
#: JSON as its standard has it; by default Spark takes more.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
DATE, TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}", r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def _typed(value: Column, kinds: str, to: str) -> Column:
    """A variant's value if it is of one of the JSON types ``kinds`` (a pattern), else null."""
    return F.when(F.schema_of_variant(value).rlike(kinds), F.try_variant_get(value, "$", to))


def _object_text(payload: str) -> tuple[Column, Column]:
    """A payload without its counter, and whether that is exactly one JSON object."""
    text = F.regexp_replace(payload, r"^[0-9]+: ", "")
    return text, F.coalesce(is_one_object(text, STRICT) & text.rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def object_fields(envelopes: DataFrame, payload: str = "data_json") -> DataFrame:
    """Adds ``fields`` to the envelopes whose payload is an object: array<struct<field, kind>>.

    A field is a top-level key; of a repeated one, the last value counts. ``kind`` is null,
    string, number, boolean, object or array. If a nested object repeats a key, Spark can't tell
    the object's types, and texts that read like another JSON value count as that.
    """
    text, valid = _object_text(payload)
    parsed = envelopes.withColumn("_text", F.when(valid, text)).where("_text IS NOT NULL").select(
        *envelopes.columns, F.map_entries(F.from_json("_text", "MAP<STRING, STRING>", STRICT)).alias("_plain"),
        F.map_entries(F.from_json("_text", "MAP<STRING, VARIANT>", STRICT)).alias("_typed"))

    def typed(value: Column) -> Column:
        kind = F.lower(F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0))
        return F.when(value.isNull() | (kind == "void"), "null").when(kind.isin("string", "boolean", "object", "array"), kind).otherwise("number")

    def guessed(value: Column) -> Column:
        return (F.when(value.isNull(), "null").when(value.startswith("{"), "object").when(value.startswith("["), "array")
                .when(value.isin("true", "false"), "boolean").when(value.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"), "number")
                .otherwise("string"))

    def fields(entries: str, kind) -> Column:
        return F.transform(entries, lambda e: F.struct(e["key"].alias("field"), kind(e["value"]).alias("kind")))

    known = F.size("_typed") == F.size("_plain")
    found = parsed.select(*envelopes.columns, F.when(known, fields("_typed", typed)).otherwise(fields("_plain", guessed)).alias("fields"))
    keys = F.col("fields.field")
    last = F.filter("fields", lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["field"]))
    return found.withColumn("fields", F.when(F.size(F.array_distinct(keys)) < F.size(keys), last).otherwise(F.col("fields")))


def parse_listings(envelopes: DataFrame, payload: str = "data_json") -> DataFrame:
    """Adds is_listing and the columns of ``FIELDS`` to each envelope.

    A payload may start with a counter and a colon. What follows must be exactly
    one JSON object; otherwise, as for null and empty payloads, is_listing is
    false. A field that is missing, or of another type than its column, is null.
    """
    text, valid = _object_text(payload)
    schema = ", ".join(f"{field} VARIANT" for field in FIELDS.values())
    parsed = envelopes.withColumn("_valid", valid).withColumn(
        "_f", F.when(F.col("_valid"), F.from_json(text, schema, STRICT)))

    def text_of(field: str) -> Column:
        return _typed(F.col(f"_f.{field}"), "^STRING", "string")

    values = {
        **{column: text_of(FIELDS[column]) for column in ("name", "city", "listing_url")},
        **{column: F.when(text_of(FIELDS[column]).rlike(rf"^{DATE}\z"), text_of(FIELDS[column]).try_cast("date"))
           for column in ("check_in", "check_out")},
        "is_available": _typed(F.col("_f.isAvailable"), "^BOOLEAN", "boolean"),
        "price": _typed(F.col("_f.price"), "^(BIGINT|DECIMAL|DOUBLE)", "double"),
        "crawled_at": F.when(text_of("tsCrawled").rlike(rf"^{DATE} {TIME}\z"),
                             F.concat(text_of("tsCrawled"), F.lit("Z")).try_cast("timestamp"))}
    # A one-row generator keeps later filters from repeating the parse.
    row = F.struct(F.col("_valid").alias("is_listing"), *[values[c].alias(c) for c in FIELDS])
    return parsed.select(*envelopes.columns, F.inline(F.array(row)))


def newest_offers(listings: DataFrame) -> DataFrame:
    """The newest row of each offer (listing_url, check_in, check_out), by event_time and arrival_seq.

    Rows that lack one of the three are no offers.
    """
    offer = ["listing_url", "check_in", "check_out"]
    newest = F.max_by(F.struct("bucket_path", "is_available", "price"), F.struct("event_time", "arrival_seq"))
    return listings.dropna(subset=offer).groupBy(*offer).agg(newest.alias("_row")).select(*offer, "_row.*")
