from quarry.llm import jobs

RULES = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}


def located(url: str | None) -> tuple[str, str]:
    _, found, rest = (url or "").partition("://")
    rest = rest.partition("?")[0].partition("#")[0] if found else ""
    host, slash, path = rest.partition("/")
    return host.lower(), slash + path


def test_every_page_is_judged_by_its_longest_rule(spark, data_root):
    folder = str(data_root / "odd")
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    found = jobs.url_verdicts(spark, folder).collect()
    assert len(found) == len(urls) and {r.verdict for r in found} == {"allow", "block"}
    for row in found:
        host, path = located(urls[row.page_id])
        fitting = [(h + p, v) for (h, p), v in RULES.items() if f".{host}".endswith(f".{h}") and path.startswith(p)]
        rule, verdict = max(fitting, key=lambda f: len(f[0]), default=(None, row.verdict))
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)
