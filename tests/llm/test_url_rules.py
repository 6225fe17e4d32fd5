import fnmatch
import random

import numpy as np
import pyarrow as pa

from waveshape.llm.block_list import BLOCKED_PATHS
from waveshape.llm.queries import BLOCKED_HOSTS, SITE_RULES, page_verdicts
from waveshape.llm.url_rules import GlobAutomaton, judge_urls
from waveshape.llm.words import text_buffer


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    rest = rest[: min([rest.find(c) for c in "?#" if c in rest] or [len(rest)])]
    host = rest.split("/", 1)[0]
    return "".join(c.lower() if c.isascii() else c for c in host), rest[len(host) :]


def verdict(host, path):
    fits = [r for r in SITE_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fits:
        best = max(fits, key=lambda r: len(r.name))
        return best.name, best.verdict
    blocked = any(word in host for word in ("casino", "-bets", "adult-", "-pills", "spam-", "ads-track"))
    return None, "block" if blocked else "allow"


def test_same_as_checking_rule_by_rule(spark, small):
    urls = [r.url for r in spark.read.parquet(f"{small}/pages.parquet").collect()] + [
        None, "", "no scheme", "http://", "http://ORG", "http://org/", "http://Org/x?y", "http://example.org/es/", "http://example.org/es",
        "http://a.EXAMPLE.org/en/1#x", "http://myexample.org/en/1", "http://a.com/x.org/", "http://a.com\0/x.org\0/", "x://a.com/fr/://b.org/",
        "http://a.com?/fr/", "http://a.com/de/\n/", "http://casino-win.example.net/x", "http://a.net/casino", "http://É.com/de/É", "http://a.org/" + "x" * 9000,
    ]
    rows = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in judge_urls(rows, SITE_RULES, BLOCKED_HOSTS).collect()}
    assert len(got) == len(urls)
    for k, url in enumerate(urls):
        host, path = parts(url)
        assert (got[k].host, got[k].path) == (host, path)
        assert (got[k].rule, got[k].verdict) == verdict(host, path)
    assert judge_urls(rows.limit(0), SITE_RULES).collect() == []


def test_kinds_of_sites_by_host_and_path(spark, tmp_path):
    """The addresses are made up for the test."""
    block = [
        "bestbets.net", "megabets.net", "poker-room.net", "adultvideos.net", "pillshop.net", "my.Casino", "x.xxx", "www.free-slots.co.uk",
        "buycialis.net", "ads.shop.net", "adserver7.net", "spamlinks.net", "link-farm.net", "hot-sex.net", "xxx-films.net", "a.net/Online_Casino/1",
        "a.net/blog/buy-viagra", "a.net/x/porn", "a.net/adclick?x=1", "a.net/xxx", "payday-loans.net",
    ]
    allow = [
        "alphabets.net", "specialist.net", "essex.net", "adulteducation.net", "pillow.net", "timeslots.net", "spamhaus.net", "loads.net", "uploads.net",
        "threads.net", "a.net/casino", "a.net/news?q=online-casino", "a.net/poker.net", "pornic.net", "a.net/uploads/1", "a.net/downloads", "tibet.net",
    ]
    rows = [(k, f"https://{address}") for k, address in enumerate(block + allow)]
    spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "'' AS html").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r.verdict for r in page_verdicts(spark, str(tmp_path)).collect()}
    assert [a for k, a in enumerate(block + allow) if got[k] != ("block" if k < len(block) else "allow")] == []
    assert {r.category for r in BLOCKED_HOSTS} == {r.category for r in BLOCKED_PATHS}


def test_globs_over_many_words_match_like_fnmatch():
    pick = random.Random(2)
    globs = ["".join(pick.choice("aab*") for _ in range(pick.randrange(9))) for _ in range(300)]
    texts = ["".join(pick.choice("ab") for _ in range(pick.randrange(12))) for _ in range(200)]
    automaton = GlobAutomaton(globs)
    assert automaton.words > 10
    want = [[fnmatch.fnmatchcase(t, g) for g in globs] for t in texts]
    assert np.array_equal(automaton.match(*text_buffer(pa.array(texts))), want)
