"""Per-page HTML reading: the one step that runs in Python.

A landed page is parsed once with the standard library's HTML parser into a small
element tree, and the few things the jobs need are read off it: the JSON-LD
objects, the embedded page state's offer list, the unit cards of the company's
layout (as raw element texts and attributes) and the admin-fee banners. Every
business rule (labels, price text, fallbacks, dedup, routing) is applied later in
Spark expressions on these fields.

Element text is the element's stripped text nodes joined by one space. An element
left open ends where the page ends, so a cut-off card keeps the fields it has.
"""

from __future__ import annotations

import json
from collections import Counter
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(("script", "style", "template"))


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "classes")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        self.classes = frozenset((attrs.get("class") or "").split())

    def strings(self, include_raw: bool = False):
        left = self.children[::-1]
        while left:
            child = left.pop()
            if isinstance(child, str):
                yield child
            elif include_raw or child.tag not in RAW_TEXT_TAGS:
                left.extend(reversed(child.children))

    def text(self) -> str:
        """Stripped text nodes joined by one space."""
        return " ".join(s.strip() for s in self.strings() if s.strip())

    def string(self) -> str | None:
        """The single text child of an element (None if it has none or several)."""
        if len(self.children) == 1 and isinstance(self.children[0], str):
            return self.children[0]
        return None

    def iter(self):
        """All elements inside this one in page order; unclosed tags nest without limit."""
        left = self.children[::-1]
        while left:
            child = left.pop()
            if not isinstance(child, str):
                yield child
                left.extend(reversed(child.children))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("[document]", {}, None)
        self.current = self.root
        self.open = Counter()  # open elements by tag, so that a stray end tag is cheap
        self.new_text = False

    def handle_comment(self, data):
        self.new_text = True  # text on both sides of a comment is two nodes

    handle_decl = handle_pi = unknown_decl = handle_comment

    def parse_marked_section(self, i, report=1):
        """Sections such as ``<![if ...]>`` are comments in HTML."""
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag, attrs):
        attr_map = {}
        for name, value in attrs:
            if name not in attr_map:
                attr_map[name] = "" if value is None else value
        node = Node(tag, attr_map, self.current)
        self.current.children.append(node)
        if tag not in VOID_TAGS:
            self.current = node
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        closed = None
        while self.open[tag] and closed != tag:
            closed = self.current.tag
            self.open[closed] -= 1
            self.current = self.current.parent

    def handle_data(self, data):
        children = self.current.children
        if children and isinstance(children[-1], str) and not self.new_text:
            children[-1] = children[-1] + data
        else:
            children.append(data)
        self.new_text = False


def parse_html(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


# ------------------------------------------------------------------ selectors
# A compound selector is (tag, classes, attrs, id); attrs maps a name to a required
# value, or to None when only presence is required. A selector is a list of
# compounds joined by the descendant combinator.


def compound(tag=None, classes=(), attrs=None, id_=None):
    return (tag, frozenset(classes), dict(attrs or {}), id_)


def _matches(node: Node, comp) -> bool:
    tag, classes, attrs, id_ = comp
    if tag is not None and node.tag != tag:
        return False
    if classes and not classes <= node.classes:
        return False
    if id_ is not None and node.attrs.get("id") != id_:
        return False
    for name, value in attrs.items():
        if name not in node.attrs:
            return False
        if value is not None and node.attrs[name] != value:
            return False
    return True


def _matches_chain(node: Node, chain) -> bool:
    if not _matches(node, chain[-1]):
        return False
    ancestor = node.parent
    for comp in reversed(chain[:-1]):
        while ancestor is not None and not _matches(ancestor, comp):
            ancestor = ancestor.parent
        if ancestor is None:
            return False
        ancestor = ancestor.parent
    return True


def select(scope: Node, chain) -> list:
    return [n for n in scope.iter() if _matches_chain(n, chain)]


def select_one(scope: Node, chain):
    for n in scope.iter():
        if _matches_chain(n, chain):
            return n
    return None


def _text(node) -> str | None:
    return node.text() if node is not None else None


# ------------------------------------------------------------ page layouts
# Card selectors of each site layout.
ROOMVAULT_CARD = [compound(classes=["unit-class-card-box"], attrs={"data-qa": "unit-class-card"})]
STOWHOUSE_CARD = [compound(classes=["unit-list-item"], attrs={"data-unitid": None})]
BOXNEST_CARD = [compound(classes=["csUnitFacilityListing"])]

_RV_SHIRT = [compound(attrs={"data-qa": "unit-size"}), compound(classes=["shirt-size"])]
_RV_DIMS = [compound(attrs={"data-qa": "unit-size"}), compound(classes=["width-depth"])]
_RV_FEATURES = [compound(attrs={"data-qa": "features"}), compound(tag="li")]
_RV_WEB = [compound(attrs={"data-qa": "web-price"})]
_RV_IN_STORE = [compound(attrs={"data-qa": "in-store-price"})]
_RV_HIGHLIGHT = [compound(classes=["promo-container"]), compound(classes=["highlighted-promo"])]

_SH_NAME = [compound(classes=["unit-name"])]
_SH_SIZE = [compound(classes=["unit-grid-item", "unit-size"]), compound(classes=["unit-size"])]
_SH_SIZE_ALT = [compound(classes=["size"])]
_SH_PROPS = [compound(classes=["unit-property-value"])]
_SH_PRICE = [compound(classes=["unit-price", "label"])]
_SH_PROMO_IMG = [compound(classes=["promotion-content"]), compound(tag="img")]
_SH_PROMO_DETAIL = [compound(classes=["promo-detail"])]
_SH_ADMIN_TOP = [compound(classes=["admin-fee-banner-reserve-top"])]
_SH_ADMIN_BELOW = [compound(classes=["admin-fee-banner-reserve-below"])]

_BN_LABEL_VISIBLE = [compound(classes=["csUnitColumn01"]), compound(tag="p"), compound(attrs={"aria-hidden": "true"})]
_BN_LABEL = [compound(classes=["csUnitColumn01"]), compound(tag="p")]
_BN_FEATURES = [compound(classes=["csDisplayFeatures"]), compound(tag="li")]
_BN_DISCOUNT = [compound(classes=["ptDiscountPriceSpan"])]
_BN_ORIGINAL = [compound(classes=["ptOriginalPriceSpan"])]
_BN_PROMO = [compound(classes=["promotions-text"])]

_LD_SCRIPT = [compound(tag="script", attrs={"type": "application/ld+json"})]
_NEXT_DATA = [compound(id_="__NEXT_DATA__")]

# Path of the offer list inside the embedded page state.
NEXT_DATA_UNITS_PATH = ("props", "pageProps", "pageData", "data", "unitClasses", "data", "unitClasses")

CARD_FIELDS = (
    "position", "id_attr", "size_a", "size_b", "feature_texts", "web_price_text", "in_store_price_text",
    "highlight_text", "unitid_attr", "name_text", "class_tokens", "has_price_node", "min_price_attr",
    "list_price_attr", "storeid_attr", "tier_attr", "promo_img_alt", "promo_detail_text", "label_text",
    "encoded_attr", "discount_text", "original_text", "data_price_attr", "data_unitprice_attr",
    "promotions_text",
)


def _empty_card(position: int) -> dict:
    card = dict.fromkeys(CARD_FIELDS)
    card["position"] = position
    card["has_price_node"] = False
    return card


def _roomvault_card(card: Node, position: int) -> dict:
    out = _empty_card(position)
    out["id_attr"] = card.attrs.get("id")
    out["size_a"] = _text(select_one(card, _RV_SHIRT))
    out["size_b"] = _text(select_one(card, _RV_DIMS))
    out["feature_texts"] = [li.text() for li in select(card, _RV_FEATURES)]
    out["web_price_text"] = _text(select_one(card, _RV_WEB))
    out["in_store_price_text"] = _text(select_one(card, _RV_IN_STORE))
    out["highlight_text"] = _text(select_one(card, _RV_HIGHLIGHT))
    return out


def _stowhouse_card(card: Node, position: int) -> dict:
    out = _empty_card(position)
    out["id_attr"] = card.attrs.get("id")
    out["unitid_attr"] = card.attrs.get("data-unitid")
    out["name_text"] = _text(select_one(card, _SH_NAME))
    size_node = select_one(card, _SH_SIZE) or select_one(card, _SH_SIZE_ALT)
    out["size_a"] = _text(size_node)
    out["feature_texts"] = [n.text() for n in select(card, _SH_PROPS)]
    out["class_tokens"] = (card.attrs.get("class") or "").split()
    price = select_one(card, _SH_PRICE)
    if price is not None:
        out["has_price_node"] = True
        out["min_price_attr"] = price.attrs.get("data-min-price")
        out["list_price_attr"] = price.attrs.get("data-list-price")
        out["storeid_attr"] = price.attrs.get("data-storeid")
        out["tier_attr"] = price.attrs.get("data-unit-tier")
    img = select_one(card, _SH_PROMO_IMG)
    out["promo_img_alt"] = img.attrs.get("alt") if img is not None else None
    out["promo_detail_text"] = _text(select_one(card, _SH_PROMO_DETAIL))
    return out


def _boxnest_card(card: Node, position: int) -> dict:
    out = _empty_card(position)
    label = select_one(card, _BN_LABEL_VISIBLE) or select_one(card, _BN_LABEL)
    out["label_text"] = _text(label)
    out["feature_texts"] = [li.text() for li in select(card, _BN_FEATURES)]
    out["encoded_attr"] = card.attrs.get("data-encodedfeatures")
    out["discount_text"] = _text(select_one(card, _BN_DISCOUNT))
    out["original_text"] = _text(select_one(card, _BN_ORIGINAL))
    out["data_price_attr"] = card.attrs.get("data-price")
    out["data_unitprice_attr"] = card.attrs.get("data-unitprice")
    out["promotions_text"] = _text(select_one(card, _BN_PROMO))
    return out


# Site layout of each company: card selector and card reader.
LAYOUTS = {
    "roomvault": (ROOMVAULT_CARD, _roomvault_card),
    "stowhouse": (STOWHOUSE_CARD, _stowhouse_card),
    "boxnest": (BOXNEST_CARD, _boxnest_card),
}


def _python_type_text(value) -> str | None:
    if value is None:
        return None
    return str(value)


def _ld_objects(root: Node) -> list:
    objects = []
    for script in select(root, _LD_SCRIPT):
        body = script.string()
        if not body:
            continue
        try:
            parsed = json.loads(body)
        except (ValueError, RecursionError):
            continue
        items = parsed if isinstance(parsed, list) else [parsed]
        for item in items:
            if isinstance(item, dict):
                objects.append({
                    "position": len(objects) + 1,
                    "ld_type": _python_type_text(item.get("@type")) if "@type" in item else None,
                    "object_json": json.dumps(item),
                })
    return objects


def _next_units(root: Node) -> tuple[bool, str | None]:
    """(state parsed as an object, JSON text of the offer list or None)."""
    node = select_one(root, _NEXT_DATA)
    if node is None:
        return False, None
    body = node.string()
    if not body:
        return False, None
    try:
        payload = json.loads(body)
    except (ValueError, RecursionError):
        return False, None
    if not isinstance(payload, dict):
        return False, None
    value = payload
    for key in NEXT_DATA_UNITS_PATH:
        value = value.get(key, {}) if isinstance(value, dict) else {}
    if not isinstance(value, list):
        return True, None
    units = [u for u in value if isinstance(u, dict)]
    return True, json.dumps(units)


def read_page(company: str, html: str) -> dict:
    """Read one page into the fields the extraction jobs use."""
    root = parse_html(html)
    selector, reader = LAYOUTS.get(company, (None, None))
    cards = []
    if selector is not None:
        cards = [reader(card, i) for i, card in enumerate(select(root, selector), start=1)]
    state_ok, units_json = _next_units(root)
    top = select_one(root, _SH_ADMIN_TOP)
    below = select_one(root, _SH_ADMIN_BELOW)
    return {
        "ld_objects": _ld_objects(root),
        "next_data_ok": state_ok,
        "next_units_json": units_json,
        "cards": cards,
        "admin_top_text": _text(top),
        "admin_below_text": _text(below),
    }
