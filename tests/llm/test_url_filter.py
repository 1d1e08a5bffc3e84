import random

from dailyflash.llm.url_filter import SOFT_LIMIT, SOFT_TERMS, STRICT_TERMS, judge_urls


def test_rules_then_vocabulary(spark):
    cases = [
        ("http://WWW.Example.com/en/x?q=1", "www.example.com", "/en/x", "www.example.com/en/", "allow"),
        ("http://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", "block"),
        ("http://a.example.com/de/#x", "a.example.com", "/de/", "com/", "allow"),
        ("http://myexample.net/es/x", "myexample.net", "/es/x", "net/es/", "block"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com?x=://a.net/es/", "example.com", "", None, "allow"),
        ("https://porn.example.org/", "porn.example.org", "/", None, "block"),
        ("https://popcorn.example.org/pornography", "popcorn.example.org", "/pornography", None, "allow"),
        ("https://a.org/sex-education", "a.org", "/sex-education", None, "allow"),
        ("https://a.org/sex/sex/sex", "a.org", "/sex/sex/sex", None, "allow"),
        ("https://a.org/nude-webcam", "a.org", "/nude-webcam", None, "block"),
        ("https://a.org/spielautomaten/wetten", "a.org", "/spielautomaten/wetten", None, "block"),
        ("https://a.org/apuestas-gratis", "a.org", "/apuestas-gratis", None, "allow"),
        ("https://a.org/download/free", "a.org", "/download/free", None, "allow"),
        ("no url", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://a.org/" + "x" * 50000, "a.org", "/" + "x" * 50000, None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "clash") for i, c in enumerate(cases)] + [(0, cases[0][0], None)], "page_id long, url string, rule string")
    got = judge_urls(pages).collect()
    assert len(got) == len(cases) + 1
    for row in got:
        assert tuple(row)[1:] == cases[row.page_id][1:], cases[row.page_id][0][:80]
    assert judge_urls(pages.limit(0)).count() == 0


def test_terms_equal_a_plain_search(spark):
    rng = random.Random(3)
    terms = [*STRICT_TERMS, *SOFT_TERMS]
    # Urls made up for the test.
    urls = ["http://site.test/" + "".join(rng.choice([*rng.sample(terms, 3), "Ab", "9"]) + rng.choice(["", "-", "/", "_"]) for _ in range(rng.randint(1, 6))) for _ in range(500)]

    def plain(url):
        url, total = url.lower(), 0
        for term in terms:
            places = [k for k in range(len(url)) if url.startswith(term, k)]
            alone = [k for k in places if not (k and url[k - 1].isalnum()) and not url[k + len(term):k + len(term) + 1].isalnum()]
            total += (SOFT_LIMIT if term in STRICT_TERMS else SOFT_TERMS[term]) if alone else 0
        return "block" if total >= SOFT_LIMIT else "allow"

    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), []).collect()}
    want = [plain(url) for url in urls]
    assert [got[k] for k in range(len(urls))] == want and len(set(want)) == 2
