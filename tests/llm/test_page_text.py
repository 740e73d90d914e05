"""Main text of made-up pages, and the line alignment against the textbook table."""

from hypothesis import given, settings
from hypothesis import strategies as st

from cinesift.llm.page_text import compare_neighbours, extract_pages, own_lines, page_lines, shared_lines

from .samples import prose

PAGES = "page_id bigint, url string, html string, text int"


@settings(max_examples=300, deadline=None)
@given(a=st.lists(st.sampled_from("abcd"), max_size=12), b=st.lists(st.sampled_from("abcde"), max_size=12))
def test_shared_lines_are_a_longest_common_subsequence(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    found = [x for x, shared in zip(a, shared_lines(a, b)) if shared]
    rest = iter(b)
    assert len(found) == best[-1][-1] and all(x in rest for x in found)


def test_markup_decides_lines_blocks_and_references():
    html = ('<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body class="no-sidebar"><nav><ul><li>menu</li></ul></nav>'
            '<header>Site</header><div class="cookie-notice">We use cookies</div><div class="ad">Buy<div>now</div></div>'
            '<article><header><h1>A &amp B&am</h1></header><p><b>One \n two.<br>three<p>R&eacute;sum&#233;<p class="share">Share<p>four<!-- x -->'
            '<form><input>Mail</form><section id="comments"><article><p>nice!</p></article></section><p>five</p></article>'
            '<aside>More</aside><footer>&copy; x</footer></body></html>')
    assert page_lines(html) == (["A & B&am", "One two. three", "Résumé", "four", "five"], True)
    assert page_lines(None) == page_lines("") == page_lines("<p> </p>") == ([], False)


def test_pages_without_telling_markup_lose_what_their_neighbours_share(table):
    def page(i):
        return f"<div>Top of the site</div><div>Today: {i}</div><div><p>{prose(i)}</p><p>{prose(100 + i)}</p></div><div>All rights reserved</div>"

    rows = [(i, f"http://a.example/news/{i}", page(i)) for i in range(6)]
    rows += [(6, "http://a.example/news/3?copy", page(3)), (7, "http://b.example/1", page(7)), (8, None, page(8)), (9, "http://[", "<p>x"), (10, "u", None)]
    docs = table([(*r, 0) for r in rows] + [(*rows[0], 0)], PAGES)
    found = extract_pages(docs).collect()
    text = {r.page_id: r.text for r in found}
    assert len(found) == 12
    for i in [*range(6), 6]:
        n = 3 if i == 6 else i
        assert text[i] == f"Today: {n}\n{prose(n)}\n{prose(100 + n)}"
    for i in (7, 8):  # nothing to compare with
        assert text[i].split("\n")[0] == "Top of the site"
    assert (text[9], text[10]) == ("x", "")
    assert extract_pages(table([], PAGES)).count() == 0


def test_all_pages_are_compared_and_markup_checks_the_outcome(table):
    def page(i, tag):
        return f"<div>Top of the site</div><{tag}><p>{prose(i)}</p><p>Quoted everywhere</p></{tag}><div>All rights reserved</div>"

    rows = [(i, f"http://a.example/{i}", page(i, "div" if i == 1 else "article"), 0) for i in range(3)]
    found = {r.page_id: (r.text, r.shared_lines) for r in extract_pages(table(rows, PAGES)).collect()}
    assert found == {0: (f"{prose(0)}\nQuoted everywhere", 3), 1: (prose(1), 3), 2: (f"{prose(2)}\nQuoted everywhere", 3)}


def test_pages_at_the_ends_of_ranges_are_compared_too(spark, table):
    schema = "host string, path string, copy_of binary, lines array<bigint>"
    rows = [(f"h{i // 20}", f"/{i:03}", bytes([i]), [1, i % 3, i // 2, 100 + i]) for i in range(90)]
    wanted = {}
    for i, (host, _, copy, lines) in enumerate(rows):
        beside = [rows[j][3] if 0 <= j < len(rows) and rows[j][0] == host else None for j in (i - 1, i + 1)]
        wanted[host, copy] = own_lines(lines, *beside)
    pages = table(rows + rows[:5], schema)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for ranges in (1, 7, 60):
            spark.conf.set("spark.sql.shuffle.partitions", ranges)
            found = compare_neighbours(pages).collect()
            assert len(found) == len(rows) and {(r.host, bytes(r.copy_of)): r.own for r in found} == wanted
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_texts_are_not_stored_on_the_way(table):
    made = [(i, f"http://a.example/{i}", f"<article><p>{prose(i)}</p></article>", 0) for i in range(5)]
    plan = extract_pages(table(made, PAGES))._jdf.queryExecution().optimizedPlan().toString()
    stored = [line for line in plan.splitlines() if "Relation [" in line and "html#" not in line]
    assert stored and not any("text#" in line or "open_lines#" in line for line in stored)
