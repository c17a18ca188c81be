"""Page elements that hold known names and prices, over made-up pages."""

from quotestream.operators.page_fields import find_page_fields

PAGES = [
    ("A", '<h1 class="Big Name">Quotes</h1><DIV class="name  big name">Acme  &amp; <b>Co</b></DIV>'
          '<span class="p">1,010.5</span><span class="p q">7</span><br class="p">'),
    ("A", '<!-- <i class="name">Acme & Co</i> --><script class="s">"<i class=p>"</script><div class="name">Acme'),
    ("B", '<span class="p">-</span><div class="name"></div><div class="name">Beta</div><p>Beta</p><p class="">Beta</p>'),
    ("none", '<span class="other">1</span>'),
    ("A", None),
    ("B", ""),
]
MESSAGES = [("A", '{"name":"Acme &  Co","price":"1,000"}'), ("A", '{"name":"Acme","price":"1,020"}'),
            ("A", '{"name":"Acme","price":"NaN"}'), ("B", '{"name":"Beta","price":"Infinity"}'),
            ("B", '{"name":"","price":"Infinity"}'), ("none", '{"name":"x","price":"-"}'), (None, '{"name":"x","price":"1"}')]


def test_finds_names_and_prices(spark):
    pages = spark.createDataFrame(PAGES, "symbol string, html string")
    messages = spark.createDataFrame(MESSAGES, "key string, value string")
    rows = find_page_fields(pages, messages).collect()
    got = {(r.tag, *r.classes): (r.pages, r.name_hits, r.price_hits) for r in rows}
    assert len(got) == len(rows)
    assert got == {
        ("h1", "big"): (1, 0, 0), ("h1", "name"): (1, 0, 0), ("h1", "big", "name"): (1, 0, 0),
        ("div", "big"): (1, 1, 0), ("div", "name"): (3, 2, 0), ("div", "big", "name"): (1, 1, 0),
        ("span", "p"): (2, 0, 1), ("span", "q"): (1, 0, 0), ("span", "p", "q"): (1, 0, 0),
        ("br", "p"): (1, 0, 0), ("script", "s"): (1, 0, 0)}
    assert find_page_fields(pages.limit(0), messages).collect() == []
