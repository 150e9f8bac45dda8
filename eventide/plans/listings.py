"""Listings from raw crawl payloads: the typed table, its quarantine, and prices by platform and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.crawl import kept_envelopes, split_bucket_path
from eventide.operators.listings import FIELDS, newest_offers, object_fields, parse_listings
from eventide.operators.reports import money_sum
from eventide.session import work_dir
from eventide.sources.tables import read_table


def write_listings(envelopes: DataFrame, path: str) -> DataFrame:
    """Write kept envelopes as listings, and those whose payload is none to a quarantine, in one pass.

    Both lie below ``path``, in the folders is_listing=true and =false. Only the
    quarantine holds payloads, unchanged. Returns the whole table.
    """
    parsed = parse_listings(kept_envelopes(envelopes))
    (parsed.withColumn("data_json", F.when(~F.col("is_listing"), F.col("data_json"))).drop("schema_tag")
     .write.partitionBy("is_listing").parquet(path))
    stored = parsed.drop("schema_tag", "is_listing").schema.add("is_listing", "boolean")
    return envelopes.sparkSession.read.schema(stored).parquet(path)


def _listings(spark: SparkSession, base: str) -> DataFrame:
    return write_listings(read_table(spark, base, "crawl_envelopes"), work_dir(spark, "listings")).where("is_listing")


def crawl_listings_table(spark: SparkSession, base: str) -> DataFrame:
    """The typed table of listings, one row for each payload that holds one."""
    return _listings(spark, base).select("arrival_seq", "bucket_path", *FIELDS)


def listing_price_report(spark: SparkSession, base: str) -> DataFrame:
    """Offers, availability and prices per platform and check-in day, by each offer's newest crawl."""
    offers = newest_offers(_listings(spark, base)).withColumn("platform", split_bucket_path("bucket_path")[2])
    price = F.when(F.col("is_available"), F.col("price"))
    return offers.groupBy("platform", "check_in").agg(
        F.count("*").alias("offers"), F.count_if("is_available").alias("available"), F.count(price).alias("priced"),
        (money_sum(price) / F.count(price)).alias("average_price"), F.min(price).alias("lowest_price"),
        F.max(price).alias("highest_price"))


def crawl_field_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per data type, the fields of its payloads, how many hold each one, and with which JSON types."""
    envelopes = kept_envelopes(read_table(spark, base, "crawl_envelopes", ["schema_tag", "bucket_path", "data_json"]))
    found = object_fields(envelopes).select(split_bucket_path("bucket_path")[4], "fields")
    # The null field, one for each payload, counts the payloads.
    each = found.select("data_type", F.explode(F.concat("fields", F.array(F.struct(
        F.lit(None).cast("string").alias("field"), F.lit("payload").alias("kind"))))).alias("f")).select("data_type", "f.*")
    kinds = {f"{kind}s": F.count_if(F.col("kind") == kind) for kind in ("null", "string", "number", "boolean", "object", "array")}
    counts = each.groupBy("data_type", "field").agg(F.count("*").alias("present"), *[n.alias(k) for k, n in kinds.items()])
    payloads = F.max(F.when(F.col("field").isNull(), F.col("present"))).over(Window.partitionBy("data_type"))
    return counts.withColumn("payloads", payloads).where("field IS NOT NULL").select(
        "data_type", "field", "payloads", "present", *kinds)


_LISTINGS_CTE = r"""
WITH payloads AS (SELECT *, regexp_replace(data_json, '^[0-9]+: ', '') AS p FROM crawl_envelopes
                  WHERE schema_tag = 'crawl.result.v1'),
valid AS (SELECT *, CASE WHEN json_valid(p) THEN p END AS j FROM payloads),
texts AS (
  SELECT *, CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
    CASE WHEN json_type(j, '$.city') = 'VARCHAR' THEN json_extract_string(j, '$.city') END AS city,
    CASE WHEN json_type(j, '$.listingUrl') = 'VARCHAR' THEN json_extract_string(j, '$.listingUrl') END AS listing_url,
    CASE WHEN json_type(j, '$.checkIn') = 'VARCHAR' THEN json_extract_string(j, '$.checkIn') END AS i,
    CASE WHEN json_type(j, '$.checkOut') = 'VARCHAR' THEN json_extract_string(j, '$.checkOut') END AS o,
    CASE WHEN json_type(j, '$.tsCrawled') = 'VARCHAR' THEN json_extract_string(j, '$.tsCrawled') END AS c
  FROM valid WHERE json_type(j) = 'OBJECT'),
listings AS (
  SELECT arrival_seq, event_time, bucket_path, name, city, listing_url,
    CASE WHEN regexp_full_match(i, '\d{4}-\d\d-\d\d') THEN try_cast(i AS DATE) END AS check_in,
    CASE WHEN regexp_full_match(o, '\d{4}-\d\d-\d\d') THEN try_cast(o AS DATE) END AS check_out,
    CASE WHEN json_type(j, '$.isAvailable') = 'BOOLEAN' THEN json_extract_string(j, '$.isAvailable')::BOOLEAN END AS is_available,
    CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract_string(j, '$.price')::DOUBLE END AS price,
    CASE WHEN regexp_full_match(c, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_cast(c AS TIMESTAMP) END AS crawled_at
  FROM texts)"""
CRAWL_LISTINGS_TABLE_SQL = _LISTINGS_CTE + """
SELECT arrival_seq, bucket_path, name, city, listing_url, check_in, check_out, is_available, price, crawled_at FROM listings
"""
LISTING_PRICE_REPORT_SQL = _LISTINGS_CTE + """,
newest AS (SELECT DISTINCT ON (listing_url, check_in, check_out) * FROM listings
           WHERE listing_url IS NOT NULL AND check_in IS NOT NULL AND check_out IS NOT NULL
           ORDER BY listing_url, check_in, check_out, event_time DESC, arrival_seq DESC)
SELECT split_part(bucket_path, '/', 3) AS platform, check_in, count(*) AS offers,
       count(*) FILTER (is_available) AS available, count(price) FILTER (is_available) AS priced,
       avg(price) FILTER (is_available) AS average_price, min(price) FILTER (is_available) AS lowest_price,
       max(price) FILTER (is_available) AS highest_price
FROM newest GROUP BY 1, 2
"""
CRAWL_FIELD_PROFILE_SQL = _LISTINGS_CTE + """,
objects AS (SELECT arrival_seq, split_part(bucket_path, '/', 5) AS data_type, j FROM valid WHERE json_type(j) = 'OBJECT'),
fields AS (SELECT data_type, e.key AS field, arg_max(e.type, e.id) AS kind
           FROM objects, json_each(objects.j) e GROUP BY arrival_seq, data_type, e.key),
totals AS (SELECT data_type, count(*) AS payloads FROM objects GROUP BY data_type)
SELECT data_type, field, any_value(payloads) AS payloads, count(*) AS present, count(*) FILTER (kind = 'NULL') AS nulls,
       count(*) FILTER (kind = 'VARCHAR') AS strings, count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numbers,
       count(*) FILTER (kind = 'BOOLEAN') AS booleans, count(*) FILTER (kind = 'OBJECT') AS objects, count(*) FILTER (kind = 'ARRAY') AS arrays
FROM fields JOIN totals USING (data_type) GROUP BY data_type, field
"""
