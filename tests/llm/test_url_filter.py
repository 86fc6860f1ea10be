from wavelake.llm.url_filter import filter_urls

CANONICAL = '<html><head><link href="https://two.example.com/de/9" rel="canonical"></head></html>'


def test_rules_aliases_and_allow_precedence(spark):
    pages = [
        (1, "http://WWW.Example.org/es/x?a#b", None, "x"),
        (2, "https://a.example.org/en/12", "", None),
        (3, "https://one.example.net/p", CANONICAL, "x"),  # an alias of a blocked page
        (4, "https://one.example.net/q", CANONICAL.replace("/de/9", "/de/8"), "x"),
        (5, "https://one.example.net/r", None, "x"),
        (6, "no address", "", "x"),
        (7, None, None, None),
        (8, "http://m.one.example.net/p/?utm_source=feed", None, "x"),
        (8, "http://m.one.example.net/p/?utm_source=feed", None, "x"),
        (9, "https://notexample.org/es/", None, "x"),
        (10, "https://x.com?y://z", None, "x"),
    ]
    redirects = [("https://one.example.net/q", "https://x.com/fr/1"), (None, "https://x.com/fr/1")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, verdict string")
    got = sorted(map(tuple, filter_urls(frame, spark.createDataFrame(redirects, "url string, alias string")).collect()))
    assert got == [
        (1, "www.example.org", "/es/x", "example.org/es/", "block"),
        (2, "a.example.org", "/en/12", "example.org/en/1", "block"),
        (3, "one.example.net", "/p", None, "block"),
        (4, "one.example.net", "/q", None, "allow"),
        (5, "one.example.net", "/r", None, "allow"),
        (6, "", "", None, "allow"),
        (7, "", "", None, "allow"),
        (8, "m.one.example.net", "/p/", None, "block"),
        (8, "m.one.example.net", "/p/", None, "block"),
        (9, "notexample.org", "/es/", "org/", "allow"),
        (10, "x.com", "", None, "allow"),
    ]
    assert filter_urls(frame.limit(0)).count() == 0
