"""Page reading and offer extraction on small pages written for the test.

All page content below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import time

from stowlens.operators import extract as X
from stowlens.sources import html_cards
from stowlens.sources.pages import page_facts

PAGES_DDL = ("run_id string, company string, source_url string, rendered boolean, fetched_at timestamp, "
             "html string, error string")
T = dt.datetime(2026, 7, 5, 11, 0, 30)

NEXT_UNITS = [
    {"uid": "1_10", "legacyCoding": "A1", "attribute": {"locker": False, "virtual": False},
     "availability": {"available": 3}, "dimensions": {"display": "5' x 10'", "size": "Small"},
     "features": [{"display": "Climate Controlled"}, {"display": ""}],
     "promotions": [{"discount": {"description": "First Month Free"}}],
     "rates": {"tier1": None, "web": 54.0, "walkIn": 64.5, "street": 70}},
    {"uid": "", "salesforceId": "a2", "attribute": {"locker": True},
     "availability": {"showLimited": True}, "dimensions": {"display": "", "size": ""},
     "rates": {"tier1": 20, "web": 25}},
    {"uid": "v", "attribute": {"virtual": True}, "dimensions": {"size": "Huge"}},
    {"breezeId": 0, "dimensions": {"size": "No id"}},
    {"uid": "1_10", "legacyCoding": "A2", "attribute": {}, "availability": {"showAvailable": True},
     "dimensions": {"display": "10' x 10'", "size": "Medium"}, "rates": {"web": 99.99}},
]

ROOMVAULT_PAGE = (
    '<html><head><script type="application/ld+json">[{"@type": ["LocalBusiness", "SelfStorage"], '
    '"name": "Vault One", "address": {"streetAddress": "1 Main St", "addressLocality": "Austin", '
    '"addressRegion": "TX", "postalCode": "78701"}, "geo": {"latitude": 0, "longitude": "-97.7"}}, 5]'
    '</script><script type="application/ld+json">{broken</script></head><body>'
    '<div class="unit-class-card-box" data-qa="unit-class-card" id="1_10">'
    '<div data-qa="unit-size"><span class="shirt-size">Small</span> <span class="width-depth">5\' x 10\'</span></div>'
    '<div data-qa="web-price"><span>$1,299</span>/mo</div>'
    '<div data-qa="in-store-price">In store  $ 64.5</div></div>'
    '<div class="unit-class-card-box" data-qa="unit-class-card" id="zz">'
    '<div data-qa="unit-size"><span class="shirt-size"></span></div></div>'
    '<div class="unit-class-card-box" data-qa="unit-class-card" id="a2">'
    '<div data-qa="unit-size"><span class="width-depth">Locker</span></div>'
    '<ul data-qa="features"><li>Indoor</li></ul>'
    '<div class="promo-container"><span class="highlighted-promo"> Only  2 left </span></div></div>'
    '<script id="__NEXT_DATA__" type="application/json">'
    + json.dumps({"props": {"pageProps": {"pageData": {"data": {"unitClasses": {"data": {
        "unitClasses": NEXT_UNITS}}}}}}})
    + '</script><p>"latitude": "30.25"</p></body></html>'
)

STOWHOUSE_PAGE = (
    '<html><body><div class="admin-fee-banner-reserve-below">New tenants pay $17 once for paperwork.</div>'
    '<div class="unit-list-item ClimateControl IsSmall" data-unitid="V_1">'
    '<div class="unit-name">Small Unit</div><div class="unit-grid-item unit-size"><span class="unit-size">'
    "5'x5'</span></div><span class=\"unit-property-value\">Indoor</span>"
    '<div class="unit-price label" data-min-price="33.0" data-list-price="">$33</div>'
    '<div class="promotion-content"><img alt="Two weeks on us" src="p.png"></div>'
    '<div class="promo-detail">Ends soon</div></div>'
    '<div class="unit-list-item" data-unitid="" id="V_2"><span class="size">10x10</span>'
    '<div class="unit-name">Cut off'
)

BOXNEST_PAGE = (
    '<html><body><div class="csUnitFacilityListing" data-price="53.00" data-unitprice="$47.5" '
    'data-encodedfeatures="CNC"><div class="csUnitColumn01"><p><span aria-hidden="true">5\'x5\'* Unit</span>'
    '<span class="sr-only">Unit size</span></p></div><ul class="csDisplayFeatures"><li>Indoor</li>'
    '<li>Climate Controlled</li></ul><div class="promotions-text">Save 12% today</div></div>'
    '<div class="csUnitFacilityListing" data-price="abc" data-unitprice="60"><div class="csUnitColumn01">'
    '<p>10x10</p></div><span class="ptDiscountPriceSpan">$55.00</span></div></body></html>'
)


def _pages(spark):
    rows = [
        ("n", "roomvault", "https://www.roomvault.example/storage/texas/austin/10", False, T, ROOMVAULT_PAGE, None),
        ("n", "stowhouse", "https://www.stowhouse.example/self-storage-tx-austin/20.html", False, T,
         STOWHOUSE_PAGE, None),
        ("n", "boxnest", "https://www.boxnest.example/texas-self-storage/austin-self-storage/30.html", False, T,
         BOXNEST_PAGE, None),
        ("n", "boxnest", "https://www.boxnest.example/texas-self-storage/austin-self-storage/31.html", False, T,
         None, "503"),
    ]
    facts = page_facts(spark.createDataFrame(rows, PAGES_DDL))
    dates = spark.createDataFrame([("n", dt.date(2026, 7, 5))], "run_id string, scrape_date date")
    return facts, dates


def test_parser_reads_open_elements_to_the_end():
    facts = html_cards.read_page("stowhouse", STOWHOUSE_PAGE)
    assert [c["unitid_attr"] for c in facts["cards"]] == ["V_1", ""]
    assert facts["cards"][1]["name_text"] == "Cut off"
    assert facts["admin_below_text"] == "New tenants pay $17 once for paperwork."
    ld = html_cards.read_page("roomvault", ROOMVAULT_PAGE)["ld_objects"]
    assert [o["ld_type"] for o in ld] == ["['LocalBusiness', 'SelfStorage']"]


def test_embedded_offers(spark):
    facts, dates = _pages(spark)
    rows = X.embedded_units(facts, dates).orderBy("_order").collect()
    assert [r.operator_unit_id for r in rows] == ["1_10", "a2"]
    first, locker = rows
    assert first.raw_size_text == "Medium 10' x 10'"
    assert first.raw_price_text == "web:$99.99 | standard:$99.99"
    assert first.raw_availability_text == "available"
    assert json.loads(first.raw_metadata) == {"source": "__NEXT_DATA__", "legacy_coding": "A2"}
    assert locker.raw_size_text == "Locker"
    assert locker.raw_price_text == "web:$20 | standard:$25"
    assert locker.raw_availability_text == "limited availability"
    assert first.facility_id == "10" and first.scrape_date == dt.date(2026, 7, 5)


def test_hybrid_cards(spark):
    facts, dates = _pages(spark)
    rows = {r.operator_unit_id: r for r in X.hybrid_card_units(facts, dates).collect()}
    assert set(rows) == {"1_10", "a2"}
    assert rows["1_10"].raw_price_text == "web:$1 | in_store:$ 64.5"
    assert rows["1_10"].raw_feature_text is None
    assert rows["1_10"].raw_promo_text is None
    assert rows["a2"].raw_feature_text == "Indoor"
    assert rows["a2"].raw_availability_text == "Only 2 left"
    assert rows["a2"].raw_price_text == "web:$20 | standard:$25"
    assert json.loads(rows["a2"].raw_metadata)["source"] == "dom+__NEXT_DATA__"


def test_attribute_cards(spark):
    facts, dates = _pages(spark)
    rows = X.attribute_card_units(facts, dates).orderBy("_order").collect()
    assert len(rows) == 2
    a, b = rows
    assert (a.operator_unit_id, a.raw_unit_label, a.raw_size_text) == ("V_1", "Small Unit", "5'x5'")
    assert a.raw_feature_text == "Indoor; Climate Controlled; Small"
    assert a.raw_price_text == "online_only:$33.0"
    assert a.raw_promo_text == "Two weeks on us; Ends soon"
    assert a.raw_admin_fee_text == "New tenants pay $17 once for paperwork." and a.raw_availability_text == "Available"
    assert (b.operator_unit_id, b.raw_size_text, b.raw_unit_label) == ("V_2", "10x10", "Cut off")


def test_coded_cards(spark):
    facts, dates = _pages(spark)
    rows = X.coded_card_units(facts, dates).orderBy("_order").collect()
    a, b = rows
    assert a.operator_unit_id == "30_1" and b.operator_unit_id == "30_2"
    assert a.raw_feature_text == "Indoor; Climate Controlled"
    assert a.raw_price_text == "online_only:$47.50 | in_store:$53"
    assert a.raw_promo_text == "Save 12% today" and a.raw_unit_label == "5'x5'* Unit"
    assert b.raw_price_text == "online_only:$55.00" and b.raw_unit_label == "10x10"


def test_page_choice_and_failures(spark):
    facts, dates = _pages(spark)
    chosen = {r.source_url[-8:]: r.route for r in X.choose_page_variant(facts, X.embedded_units(facts, dates))
              .collect()}
    assert set(chosen.values()) == {"static_cards"}
    assert len(chosen) == 3


CARD = '<div class="csUnitFacilityListing" data-price="{}"><p>8x8</p></div>'


def test_no_markup_hides_the_rest_of_a_page():
    for between in ("<![foo bar]>", "<p>" * 5000, "<!-- note -->", "<?php x ?>", "<![CDATA[ x ]]>"):
        page = html_cards.read_page("boxnest", CARD.format(31) + between + CARD.format(42))
        assert len(page["cards"]) == 2, between[:20]


def test_comment_separates_text():
    assert html_cards.parse_html("<b>$33<!-- -->/mo</b>").text() == "$33 /mo"


def test_deeply_nested_json_gives_no_object():
    deep = "[" * 200_000 + "]" * 200_000
    page = html_cards.read_page("roomvault", f'<script type="application/ld+json">{deep}</script>' + '<script type="application/ld+json">{"@type": "Place"}</script>')
    assert [o["ld_type"] for o in page["ld_objects"]] == ["Place"]


def test_only_json_zeros_count_as_unset(spark):
    from pyspark.sql import functions as F

    from stowlens.operators.extract import truthy

    expected = {"000": True, "00": True, "7": True, "0": False, "0.0": False, "-0": False, "0e5": False, "": False, "false": False}
    rows = spark.createDataFrame([(v,) for v in expected], "x string").select("x", truthy(F.col("x")).alias("set"))
    assert {r.x: r.set for r in rows.collect()} == expected


def test_stray_end_tags_change_nothing_and_stay_cheap():
    assert html_cards.parse_html("<div><b>a</i></b></br></b>c</div></div>d").text() == html_cards.parse_html("<div><b>a</b>c</div>d").text()
    page = html_cards.parse_html("<div/><p><b>x</p>y")
    assert [getattr(c, "tag", c) for c in page.children] == ["div", "p", "y"]
    started = time.process_time()
    html_cards.parse_html("<u>" * 20_000 + "</i>" * 20_000)
    assert time.process_time() - started < 5  # climbing the open elements each time takes over twenty seconds
