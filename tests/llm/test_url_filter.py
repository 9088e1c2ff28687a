from weekmart.llm.url_filter import judge

PAGES, RULES = "page_id long, url string, html string", "rule string, verdict string"


def verdicts(spark, pages, rules):
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge(spark.createDataFrame(pages, PAGES), spark.createDataFrame(rules, RULES)).collect()}


def test_rules(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/de/", "block")]
    urls = ["http://A.Example.ORG/es/x?q=/en/", "https://example.org/en/12#a", "http://example.org/en/2", "http://example.org", "http://notexample.org/es/", "ftp://x.com/de/?a", "http://x.com/DE/", "no scheme", None, "http://É.org/", "a://b://org/", "://org/"]
    out = verdicts(spark, [(i, u, None) for i, u in enumerate(urls)], rules)
    assert [out[i][:3] for i in range(12)] == [
        ("a.example.org", "/es/x", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"), ("example.org", "/en/2", "org/"), ("example.org", "", None),
        ("notexample.org", "/es/", "org/"), ("x.com", "/de/", "com/de/"), ("x.com", "/DE/", None), ("", "", None), ("", "", None), ("É.org", "/", "org/"), ("b:", "//org/", None), ("org", "/", "org/")]
    assert [out[i][3] for i in (0, 1, 2, 4, 5, 7, 8)] == ["block", "block", "allow", "allow", "block", "allow", "allow"]


def test_links_decide_where_no_rule_fits(spark):
    to = lambda *hosts: "".join(f"<a HREF='https://{h}/x'>x</a>" for h in hosts)
    pages = [(1, "http://good.net/ok/", to("friend.net")), (2, "http://bad.net/no/", to("victim.net")), (3, "http://friend.net/", ""), (4, "http://farm.net/", to("bad.net", "bad.net")), (5, "http://victim.net/", to("good.net")), (6, "http://alone.net/", None), (7, "http://Farm.net/b", None)]
    out = verdicts(spark, pages, [("good.net/ok/", "allow"), ("bad.net/no/", "block")])
    assert {i: v[3] for i, v in out.items()} == {1: "allow", 2: "block", 3: "allow", 4: "block", 5: "allow", 6: "allow", 7: "block"}


def test_distrust_reaches_the_start_of_a_long_chain(spark):
    pages = [(i, f"http://h{i}.net/", f"<a href='http://h{i + 1}.net/'>x</a>") for i in range(30)] + [(30, "http://h30.net/no/", None)]
    out = verdicts(spark, pages, [("h30.net/no/", "block")])
    assert {v[3] for v in out.values()} == {"block"}


def test_empty_and_repeated(spark):
    assert verdicts(spark, [], [("org/", "allow")]) == {}
    rows = [(1, "http://a.org/", None)] * 3 + [(None, None, None)]
    assert judge(spark.createDataFrame(rows, PAGES), spark.createDataFrame([], RULES)).count() == 4
