from shopflow.plans.intermediate import int_events_uri_parsed
from shopflow.plans.staging import stg_events
from tests.shop_rows import raw_tables

# Made-up click rows exercising the URI patterns.
URIS = [
    ("/product/123?utm=a,b", ("123", "", "", "")),
    ("/Product/5", ("", "", "", "")),
    ("/product/", ("", "", "", "")),
    ("/department/men/category/tees%20%26%20tanks/brand/acme?q=/x", ("", "men", "tees%20%26%20tanks", "acme?q=")),
    ("/department/women/category/jeans/brand/", ("", "", "", "")),
    ("/department/women/category/jeans/brand/b/extra", ("", "women", "jeans", "b")),
    ("/department//category/jeans/brand/b", ("", "", "", "")),
    ("/cart", ("", "", "", "")),
    (None, (None, None, None, None)),
]


def test_uri_fields(spark):
    events = [(i, "s", None, i, f"10:00:{i:02d}", "product", uri) for i, (uri, _) in enumerate(URIS, start=1)]
    parsed = int_events_uri_parsed(stg_events(raw_tables(spark, events)["web_events"]))
    got = {
        r["uri"]: (r["viewed_product_id"], r["viewed_department_gender"], r["viewed_category"], r["viewed_brand"])
        for r in parsed.collect()
    }
    assert got == dict(URIS)
