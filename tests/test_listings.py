"""Listings from crawl payloads."""

import datetime as dt

import pytest

from compare import assert_same
from conftest import data_dir
from eventide.operators.listings import object_fields
from eventide.plans import listings

CASES = [(listings.crawl_listings_table, listings.CRAWL_LISTINGS_TABLE_SQL),
         (listings.listing_price_report, listings.LISTING_PRICE_REPORT_SQL),
         (listings.crawl_field_profile, listings.CRAWL_FIELD_PROFILE_SQL)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_listings_match_sql(spark, query, sql, folder):
    assert_same(query(spark, data_dir(folder)), data_dir(folder), sql, digits=9)


def test_payloads_that_are_no_object_are_kept_unchanged(spark, scratch):
    # Payloads made up for the test.
    good = ['12: {"name":"","city":1,"price":"9","isAvailable":"true","checkIn":"2024-02-30","tsCrawled":"2024-03-01 10:00:00"}',
            ' {"name":"é","price":9,"isAvailable":true,"checkIn":"2024-02-29","Price":3}\n', "{}", '{"price":1.5e1,"name":null}']
    bad = [None, "", "1: ", "12:{}", "1:  {} x", '{"a":1} {"b":2}', "{'name':'x'}", '{"name":"a\nb"}', "[{}]", '"{}"', "{", '{"price":NaN}', "1: 2: {}"]
    rows = [(i, "crawl.result.v1", i, "a/b/c/d/e/", t) for i, t in enumerate(good + bad)] + [(99, "other", 0, "a/b/c/d/e/", "{}")]
    table = listings.write_listings(spark.createDataFrame(
        rows, "arrival_seq LONG, schema_tag STRING, event_time LONG, bucket_path STRING, data_json STRING"), f"{scratch}/t")
    assert {r.arrival_seq - len(good): r.data_json for r in table.where("NOT is_listing").collect()} == dict(enumerate(bad))
    got = {r.arrival_seq: (r.name, r.city, r.price, r.is_available, r.check_in) for r in table.where("is_listing").collect()}
    assert got == {0: ("", None, None, None, None), 1: ("é", None, 9.0, True, dt.date(2024, 2, 29)), 2: (None,) * 5,
                   3: (None, None, 15.0, None, None)}


def test_fields_of_payloads_by_json_type(spark):
    # Payloads made up for the test: repeated and empty keys, an escaped key, and a nested object that repeats a key.
    payloads = ['3: {"a":1,"a":"1","":null,"\\u0062":[1],"b":{"c":1},"n":-1.5e3,"t":true,"A":""}', '{"a":{"c":1,"c":2},"b":"x","n":7,"z":null}',
                "{}", "[1]", None, "", '{"a":1} x']
    found = object_fields(spark.createDataFrame(list(enumerate(payloads)), "i INT, data_json STRING"))
    assert {r.i: {f.field: f.kind for f in r.fields} for r in found.collect()} == {
        0: {"a": "string", "": "null", "b": "object", "n": "number", "t": "boolean", "A": "string"},
        1: {"a": "object", "b": "string", "n": "number", "z": "null"}, 2: {}}
    assert max(len(r.fields) for r in found.collect()) == 6
