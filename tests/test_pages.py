"""Page walkers and page flows: hand-written pages, then brute-force checks
over the stored sf0.01 pages."""

import datetime as dt
import random
import re
from html.parser import HTMLParser

import pytest

from ledgerlark.plans import bond, gold, listing
from ledgerlark.sources.html import _TreeBuilder, bond_table_rows, gold_table_rows, listing_block_rows, page_link_texts
from ledgerlark.sources.tables import read_table

GOLD_PAGE = """<html><body>
<table class="other"><tbody><tr><td>x</td><td>1</td><td>2</td><td>3</td><td>4</td></tr></tbody></table>
<table class="wide gia-vang-search-data-table"><tbody>
<tr><th>Loại</th><th>Mua</th><th>Bán</th><th>Mua hq</th><th>Bán hq</th></tr>
<tr><td>SJC</td><td><span class="fixW">150,000</span><span>500</span></td>
<td><span class="fixW">152,000</span></td><td>149,500</td><td>151,500</td></tr>
<tr><td colspan="5">note</td></tr>
<tr><td> Nhẫn <b>9999</b>
 &amp; co </td><td><span class="fixW"> 1,000 </span></td><td>2,000</td><td></td><td> </td></tr>
<tr><td>Empty</td><td><span class="fixW"></span></td><td><span class="fixW">abc</span></td><td>1</td><td>2</td></tr>
</tbody></table>
<table class="gia-vang-search-data-table"><tbody><tr><td>Second</td><td>1</td><td>2</td><td>3</td><td>4</td></tr></tbody></table>
</body></html>"""


class StandardSteps(_TreeBuilder):
    updatepos, parse_starttag, parse_endtag = HTMLParser.updatepos, HTMLParser.parse_starttag, HTMLParser.parse_endtag


def tree(builder, body):
    b = builder()
    b.feed(body)
    b.close()
    shown = lambda e: e if isinstance(e, str) else (e.tag, e.attrs, [shown(c) for c in e.children])
    return shown(b.root)


def test_bare_cells_need_no_search_for_attributes(monkeypatch):
    seen, step = [], HTMLParser.parse_starttag
    monkeypatch.setattr(HTMLParser, "parse_starttag", lambda self, i: seen.append(self.rawdata[i : i + 4]) or step(self, i))
    tree(_TreeBuilder, "<table><tr><td>1</td><td class='a'>2</td></tr></table>")
    assert seen == ["<tab", "<td "]


def test_tree_is_that_of_the_standard_steps():
    """Made-up pages of tags in any order, many of them broken."""
    parts = ["<td>", "</td>", "<tr>", "</tr>", "<TD>", "</TD >", "<td", "<td/>", "</td", "<td a='>'>", "<script>", "</script>", "<!-- ", " -->", "<", "&amp;", "&", "x\n", "<table id=t>", "</table>", "<br>"]
    pick = random.Random(5)
    for _ in range(3000):
        body = "".join(pick.choices(parts, k=pick.randint(1, 25)))
        assert tree(_TreeBuilder, body) == tree(StandardSteps, body), body


def test_gold_walker():
    rows = gold_table_rows(GOLD_PAGE)
    assert [r[0] for r in rows] == [1, 3, 4]
    assert rows[0] == (1, "SJC", "150,000", "152,000", "149,500", "151,500")
    assert rows[1][1] == "Nhẫn9999& co"
    assert rows[1][2] == " 1,000 " and rows[1][3] is None
    assert gold_table_rows("<html></html>") == [] and gold_table_rows(None) == []


def test_gold_flow_on_hand_page(spark):
    pages = spark.createDataFrame(
        [(1, dt.date(2025, 3, 1), dt.datetime(2025, 3, 1, 10), "u", 200, GOLD_PAGE)] * 2,
        "doc_idx long, request_date date, fetched_at timestamp, url string, status int, body string",
    )
    q = {r["pos"]: r for r in gold.quotes(pages).collect()}
    assert set(q) == {1}
    assert float(q[1]["gia_mua"]) == 150000 and float(q[1]["gia_ban_homqua"]) == 151500
    import hashlib

    assert q[1]["id"] == hashlib.md5("SJC2025-03-01".encode()).hexdigest()
    rej = {r["pos"]: r["reason"] for r in gold.rejects(pages).collect()}
    assert rej == {3: "missing_span", 4: "bad_number"}


BOND_PAGE = """<table id="rates_bonds_table_1"><thead><tr><th>a</th></tr></thead><tbody>
<tr><td colspan="9">Source</td></tr>
<tr><td><span class="f" title="Vietnam"></span></td><td> Vietnam  10Y </td><td>3.950</td><td>3,900.5</td>
<td>3.980</td><td>3.890</td><td>+0.050</td><td>+1.28%</td><td> 09:30:00 </td></tr>
<tr><td></td><td>Laos 1Y</td><td>1</td><td>1</td><td>1</td><td>1</td><td>0</td><td>0%</td><td>12/08</td></tr>
<tr><td><span title="Vietnam"></span></td><td>Vietnam 2Y</td><td>-</td><td>1</td><td>1</td><td>1</td><td>0</td><td>0%</td><td>x</td></tr>
<tr><td><span title="Vietnam"></span></td><td> </td><td>1</td><td>1</td><td>1</td><td>1</td><td>0</td><td>0%</td><td>x</td></tr>
</tbody></table>
<table id="other"><tbody><tr><td>1</td><td>2</td><td>3</td><td>4</td><td>5</td><td>6</td><td>7</td><td>8</td><td>9</td></tr></tbody></table>"""


def test_bond_walker_and_flow(spark):
    rows = bond_table_rows(BOND_PAGE)
    assert [r[1] for r in rows] == [1, 2, 3, 4]
    assert rows[0][2:4] == ("Vietnam", "Vietnam  10Y")
    pages = spark.createDataFrame(
        [(1, dt.datetime(2025, 3, 1, 18), 200, BOND_PAGE), (2, dt.datetime(2025, 3, 1, 19), 403, "blocked")],
        "doc_idx long, fetched_at timestamp, status int, body string",
    )
    q = sorted(bond.quotes(pages).collect(), key=lambda r: r["row_pos"])
    assert [r["row_pos"] for r in q] == [1, 2]
    assert q[0]["previous"] == pytest.approx(3900.5) and q[0]["change"] == pytest.approx(0.05) and q[0]["change_pct"] == "+1.28%"
    assert q[1]["country"] is None and q[1]["tenor"] == "1Y"
    rej = sorted((r["doc_idx"], r["row_pos"], r["reason"]) for r in bond.rejects(pages).collect())
    assert rej == [(1, 3, "bad_number"), (1, 4, "empty_name"), (2, None, "http_status")]
    staged = bond.staging_rows(bond.quotes(pages), dt.datetime(2026, 1, 1))
    assert staged.count() == 1


LISTING_PAGE = """<div class="investor-relations-content-link-parent"><a class="exportfile" href="a&amp;b.pdf">
  Report A </a><div class="investor-relations-content-time"> 01/02/2024 </div></div>
<div class="investor-relations-content-link-parent"><span>no link</span></div>
<div class="investor-relations-content-link-parent"><a class="exportfile" href="b.pdf">Report B</a></div>
<div class="investor-relations-content-link-parent"><a class="exportfile" href="all.pdf">All</a></div>
<nav><a class="page-link">1</a><a class="page-link"> 9 </a><a class="page-link">12</a><a class="page-link">Next</a><a class="page-link">²</a></nav>"""


def test_listing_walkers():
    assert listing_block_rows(LISTING_PAGE) == [(0, "Report A", "a&b.pdf", "01/02/2024"), (2, "Report B", "b.pdf", "")]
    assert [t for (t,) in page_link_texts(LISTING_PAGE)] == ["1", " 9 ", "12", "Next", "²"]


def test_last_page_rule(spark):
    day = dt.date(2025, 1, 1)
    pages = spark.createDataFrame(
        [("s", 10, 1, 1, day, 200, LISTING_PAGE), ("s", 11, 1, 2, day, 502, "bad gateway")],
        "site string, report_type int, page int, fetch_id long, crawl_date date, status int, body string",
    )
    got = {r["report_type"]: r["last_page"] for r in listing.last_pages(pages).collect()}
    assert got == {10: 12, 11: 1}


# ---------------------------------------------------------------- brute force
def _gold_by_regex(body):
    """Independent reading of the generated gold pages by regular expressions."""
    m = re.search(r'<table class="[^"]*gia-vang-search-data-table[^"]*">.*?<tbody>(.*?)</tbody>', body or "", re.S)
    if not m:
        return []
    out = []
    for pos, tr in enumerate(re.findall(r"<tr>(.*?)</tr>", m.group(1), re.S)):
        tds = re.findall(r"<td[^>]*>(.*?)</td>", tr, re.S)
        if len(tds) < 5:
            continue
        name = "".join(s.strip() for s in re.sub(r"<[^>]+>", "\0", tds[0]).split("\0") if s.strip())
        out.append((pos, name))
    return out


def test_gold_candidates_match_regex_reading(spark, sf001):
    pages = read_table(spark, sf001, "gold_pages").dropDuplicates(["doc_idx"]).collect()
    import html as h

    want = sorted((p["doc_idx"], pos, h.unescape(name)) for p in pages for pos, name in _gold_by_regex(p["body"]))
    got = sorted((r["doc_idx"], r["pos"], r["name"]) for r in gold.candidate_rows(read_table(spark, sf001, "gold_pages")).collect())
    assert got == want


def _history_brute_force(blocks):
    """Apply each crawl date's snapshot in turn, in plain Python."""
    by_date = {}
    for b in sorted(blocks, key=lambda r: (r["crawl_date"], r["site"], r["report_type"], r["page"], r["block_pos"])):
        by_date.setdefault(b["crawl_date"], {}).setdefault(b["news_id"], b)
    versions, current, listed_by = [], {}, {}
    for d in sorted(by_date):
        snap = by_date[d]
        crawled = {b["site"] for b in blocks if b["crawl_date"] == d}
        for nid, v in list(current.items()):
            if nid not in snap and listed_by[nid] in crawled:
                v["is_current"], v["is_deleted"], v["valid_to"] = 0, 1, d
                del current[nid]
        for nid, b in snap.items():
            listed_by[nid] = b["site"]
            cur = current.get(nid)
            if cur is not None and all(cur[c] == b[c] for c in ("title", "link", "date_publish")):
                continue
            if cur is not None:
                cur["is_current"], cur["valid_to"] = 0, d
            n = sum(1 for v in versions if v["news_id"] == nid) + 1
            v = {"news_id": nid, "version": n, "title": b["title"], "link": b["link"], "date_publish": b["date_publish"], "report_type": b["report_type"], "is_current": 1, "is_deleted": 0, "valid_from": d, "valid_to": None}
            versions.append(v)
            current[nid] = v
    return versions


def _history_by_site_brute_force(blocks):
    """Each site's crawls applied in turn to that site's history only."""
    sites = {}
    for b in blocks:
        sites.setdefault(b["site"], []).append(b)
    out = []
    for site, rows in sites.items():
        out += [{**v, "site": site} for v in _history_brute_force(rows)]
    return out


def _norm_version(v):
    cols = ("news_id", "version", "report_type", "title", "link", "date_publish", "is_current", "is_deleted")
    vto = str(v["valid_to"])[:10] if v["valid_to"] else None
    return tuple(v[c] for c in cols) + (str(v["valid_from"])[:10], vto)


def test_history_matches_sequential_application(spark, sf001):
    b = listing.blocks(read_table(spark, sf001, "listing_pages"))
    want = _history_brute_force(b.collect())
    got = listing.history_from_snapshots(b).collect()
    assert sorted(map(_norm_version, got), key=str) == sorted(map(_norm_version, want), key=str)
    assert len(got) > len({r["news_id"] for r in got})


def test_history_by_site_matches_per_site_application(spark, sf001):
    b = listing.blocks(read_table(spark, sf001, "listing_pages"))
    want = _history_by_site_brute_force(b.collect())
    got = listing.history_from_snapshots(b, by=["site"]).collect()
    norm = lambda v: (v["site"],) + _norm_version(v)
    assert sorted(map(norm, got), key=str) == sorted(map(norm, want), key=str)
    assert {r["site"] for r in got} == {r["site"] for r in want}


def test_history_by_site_keeps_other_sites_open(spark):
    day = lambda d: dt.date(2025, 1, d)
    rows = [
        # site a lists entry x twice; site b lists y on day 1 only and is crawled again on day 3 with z
        ("a", 10, day(1), "x", "t1", "01/01/2025", "l1", 1, 0),
        ("b", 10, day(1), "y", "t2", "01/01/2025", "l2", 1, 0),
        ("a", 10, day(2), "x", "t1", "01/01/2025", "l1", 1, 0),
        ("b", 10, day(3), "z", "t3", "02/01/2025", "l3", 1, 0),
    ]
    cols = ["site", "report_type", "crawl_date", "news_id", "title", "date_publish", "link", "page", "block_pos"]
    b = spark.createDataFrame(rows, cols)
    got = {(r["site"], r["news_id"]): (r["is_current"], r["is_deleted"], r["valid_to"]) for r in listing.history_from_snapshots(b, by=["site"]).collect()}
    assert got[("a", "x")] == (1, 0, None)
    assert got[("b", "y")] == (0, 1, dt.datetime(2025, 1, 3))
    assert got[("b", "z")] == (1, 0, None)
    shared = {r["news_id"]: (r["is_deleted"], r["valid_to"]) for r in listing.history_from_snapshots(b).collect()}
    assert shared == {"x": (0, None), "y": (1, dt.datetime(2025, 1, 3)), "z": (0, None)}


def test_history_of_an_entry_that_moves_between_sites(spark):
    """Made-up crawls of two sites, applied one by one and at once."""
    rnd = random.Random(11)
    rows = []
    for d in range(1, 25):
        for site in "ab":
            if rnd.random() < 0.6:
                rows += [(site, 10, dt.date(2025, 1, d), n, n, "01/01/2025", rnd.choice(["l1", "l1", "l2"]), 1, i) for i, n in enumerate("uvwxyz") if rnd.random() < 0.6]
    b = spark.createDataFrame(rows, ["site", "report_type", "crawl_date", "news_id", "title", "date_publish", "link", "page", "block_pos"])
    got = sorted(map(_norm_version, listing.history_from_snapshots(b).collect()), key=str)
    assert got == sorted(map(_norm_version, _history_brute_force(b.collect())), key=str)
    assert len(got) > 30


def test_links_follow_the_site(spark):
    page = (7, "ir.one.example", 11, 1, dt.date(2025, 1, 1), 200, LISTING_PAGE)
    pages = spark.createDataFrame([page], "fetch_id long, site string, report_type int, page int, crawl_date date, status int, body string")
    assert {r["link"] for r in listing.blocks(pages).collect()} == {f"https://ir.one.example/document/11/vi/{h}" for h in ("a&b.pdf", "b.pdf")}
    assert {r["link"] for r in listing.blocks(pages, "p/").collect()} == {"p/11/vi/a&b.pdf", "p/11/vi/b.pdf"}


def _series_brute(staged):
    by_product = {}
    for r in staged:
        by_product.setdefault(r["loai_vang"], {})[r["ngay"]] = r
    out = []
    for product, days in by_product.items():
        day, last = min(days), (None, None)
        while day <= max(days):
            r = days.get(day)
            if r is not None:
                last = (r["gia_mua"], r["gia_ban"])
            out.append((product, day, r and r["gia_mua"], r and r["gia_ban"], int(r is None), last[0], last[1]))
            day += dt.timedelta(days=1)
    return out


def test_price_series_matches_calendar_walk(spark, sf001):
    from .frames import _norm, spark_rows

    staged = gold.staging_rows(gold.quotes(read_table(spark, sf001, "gold_pages")), dt.datetime(2026, 1, 1))
    expected = _series_brute([r.asDict() for r in staged.collect()])
    assert expected
    norm = sorted((tuple(_norm(x) for x in r) for r in expected), key=lambda r: tuple((x is None, str(x)) for x in r))
    assert spark_rows(gold.price_series(staged)) == norm


def test_price_series_fills_gaps(spark):
    from decimal import Decimal

    rows = [
        ("a", "SJC", Decimal(10), Decimal(11), dt.date(2025, 1, 1)),
        ("b", "SJC", Decimal(12), Decimal(13), dt.date(2025, 1, 4)),
        ("c", "PNJ", Decimal(5), Decimal(6), dt.date(2025, 1, 2)),
    ]
    staged = spark.createDataFrame(rows, "id string, loai_vang string, gia_mua decimal(20,4), gia_ban decimal(20,4), ngay date")
    got = sorted((r["loai_vang"], r["ngay"].day, r["is_missing"], r["last_buy"]) for r in gold.price_series(staged).collect())
    assert got == [("PNJ", 2, 0, 5), ("SJC", 1, 0, 10), ("SJC", 2, 1, 10), ("SJC", 3, 1, 10), ("SJC", 4, 0, 12)]
