import itertools
import random

import pytest

from claimscope.llm.main_text import Region, content, extract, main_text

PROSE = "A long sentence that a reader came for, with many words in it, and then some more of them."

# Pages made up for the test: (html, main text).
PAGES = [
    (f"<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav>"
     f"<div class='ad'>{PROSE}</div><article><h1>Head &amp; more</h1><p><b>Bold\n text.<br><p>{PROSE}</article><footer>&copy; site {PROSE}</footer></body></html>",
     f"Head & more Bold text. {PROSE}"),
    (f"<body class='has-sidebar'><div id=wrapper class=layout-with-sidebar><main><p>{PROSE}</p><div class=\"promo\">{PROSE}</div><ul><li>one<li>two</ul></main>"
     f"<aside>{PROSE}</aside></div><section id=comments><article>{PROSE}</article></section>", f"{PROSE} one two"),
    (f"<div class='cookie-notice'>{PROSE}</div><div class=content><p>{PROSE}</p><form><label>Mail</label><input name=a></form><p>in<i>side</i> a &lt;b&gt;</p></div>",
     f"{PROSE} inside a <b>"),
    (PROSE, PROSE), ("", ""), (None, ""), ("<p", "<p"), ("<nav>only a menu</nav>", ""), ("<!-- never closed <p>x", ""), ("<script>never closed", ""),
]


@pytest.mark.parametrize("page, text", PAGES)
def test_made_up_pages(page, text):
    assert main_text(page) == text


def test_cut_is_the_cheapest_labelling():
    pick = random.Random(1)
    for _ in range(60):
        regions = [Region(leaning=pick.uniform(-1, 1), words=4, linked=4) for _ in range(6)]
        order = [pick.choice(regions) for _ in range(9)]
        nodes = list(dict.fromkeys(order))
        ties = {frozenset((id(a), id(b))) for a, b in zip(order, order[1:]) if a is not b}

        def price(kept):
            inside = {id(r) for r in kept}
            return sum(abs(r.cost()) for r in nodes if (r.cost() > 0) != (id(r) in inside)) + sum(len(t & inside) == 1 for t in ties)

        best = min(price(s) for n in range(len(nodes) + 1) for s in itertools.combinations(nodes, n))
        assert price(content(order)) == pytest.approx(best)


def test_table_of_pages(spark):
    rows = [(k, f"u{k}", page, "x") for k, (page, _) in enumerate(PAGES)] + [(0, None, PAGES[0][0], None), (None, "u", "<p>" * 100_000 + PROSE, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted((r.page_id is None, r.page_id, r.url or "", r.text) for r in extract(pages).collect())
    want = [(False, k, f"u{k}", text) for k, (_, text) in enumerate(PAGES)] + [(False, 0, "", PAGES[0][1]), (True, None, "u", PROSE)]
    assert got == sorted(want)
    assert extract(pages.limit(0)).count() == 0
