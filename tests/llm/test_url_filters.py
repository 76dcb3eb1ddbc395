import re
import random

import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm import url_filters
from quarry.llm.url_filters import ALLOW, BLOCK, GlobAutomaton, UrlRule


def as_regex(glob: str) -> re.Pattern:
    """The same glob, written out for Python's own matcher."""
    host, slash, path = glob.partition("/")
    parts = [re.escape(host).replace(r"\*", "[^/]*").replace(r"\?", "[^/]"), slash]
    return re.compile("(?s)" + "".join(parts) + re.escape(path).replace(r"\*", ".*").replace(r"\?", "."))


def test_automaton_finds_what_single_patterns_find():
    pick = random.Random(5)
    globs = ["".join(pick.choices("ab*?./", k=pick.randint(0, 9))) for _ in range(60)]
    globs.append("a" * 70 + "*b/")  # reaches over a word of 64 bits
    texts = ["".join(pick.choices("ab./", k=pick.randint(0, 12))) for _ in range(3000)]
    texts += ["", "a" * 70 + "ab/", "a" * 70 + "/b/", "a" * 5000]
    for some in (globs, *([g] for g in globs[:20])):
        found = GlobAutomaton(some).first_fitting(pa.array(texts)).tolist()
        patterns = [as_regex(g) for g in some]
        for text, number in zip(texts, found):
            assert number == next((i for i, p in enumerate(patterns) if p.fullmatch(text)), -1), text


def test_longest_rule_decides(spark):
    rules = [
        UrlRule(BLOCK, "net/"), UrlRule(ALLOW, "example.net/en/"), UrlRule(ALLOW, "same.org/a"), UrlRule(BLOCK, "same.org/a")
    ]
    expected = {
        "http://Example.NET/en/1?q": ("example.net", "/en/1", "example.net/en/", ALLOW),
        "http://sub.example.net/EN/": ("sub.example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://x.com/a.net/b": ("x.com", "/a.net/b", None, ALLOW),
        "http://a.net": ("a.net", "", None, ALLOW),
        "http://a.net?x=/": ("a.net", "", None, ALLOW),
        "http://same.org/abc": ("same.org", "/abc", "same.org/a", BLOCK),
        "http://my-casino.org/play": ("my-casino.org", "/play", None, BLOCK),
        "http://x.org/casino": ("x.org", "/casino", None, ALLOW),
        "a://b://c/d": ("b:", "//c/d", None, ALLOW),
        "net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
        "http://é.net/\n": ("é.net", "/\n", "net/", BLOCK),
        "http://long.com/" + "x" * 100_000: ("long.com", "/" + "x" * 100_000, None, ALLOW),
    }
    rows = [(i, url, "kept", "replaced") for i, url in enumerate(expected)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, extra string, host string")
    found = url_filters.judge_urls(pages, rules).collect()
    assert len(found) == len(rows) and {r.extra for r in found} == {"kept"}
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == expected
    assert url_filters.judge_urls(pages.where("false"), rules).count() == 0
    assert url_filters.judge_urls(pages, [], []).where(F.col("verdict") != ALLOW).count() == 0
