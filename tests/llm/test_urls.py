"""URL rules and the learnt verdict."""

from tidewise.llm.jobs import URL_RULES
from tidewise.llm.urls import judge_urls


def test_rules_and_model(spark):
    rows = [
        ("http://A.Example.NET/en/1?x#y", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("https://example.net/de/", "example.net", "/de/", "net/", "block"),
        ("ftp://net", "net", "", None, None),
        ("x://badexample.com/de/1", "badexample.com", "/de/1", None, None),
        ("http://m.example.com/de/1://q", "m.example.com", "/de/1://q", "example.com/de/", "block"),
        ("http://a.org/fr/\nb", "a.org", "/fr/\nb", "org/fr/", "allow"),
        ("http://www.casino-jackpots.example.com/en/450", "www.casino-jackpots.example.com", "/en/450", None, "block"),
        ("http://blog.mountain-birds.example.com/en/519", "blog.mountain-birds.example.com", "/en/519", None, "allow"),
        (None, "", "", None, None), ("", "", "", None, None), ("no scheme/en/", "", "", None, None),
    ]
    pages = spark.createDataFrame([(k, r[0], "other") for k, r in enumerate(rows)], "page_id long, url string, host string")
    got = sorted(judge_urls(pages, URL_RULES).collect())
    assert [(r.host, r.path, r.rule) for r in got] == [r[1:4] for r in rows]
    assert all(want is None or r.verdict == want for r, (*_, want) in zip(got, rows)) and {r.verdict for r in got} == {"block", "allow"}
    assert judge_urls(pages.limit(0), URL_RULES).collect() == []


# Made up for the test, after the words that the model learns from were fixed.
SPAM = """best-online-casino pokerroom24 super-slots-club fastpaydayloan xxx-movies-hd sexcams-live free-torrents-hub keygens-and-cracks
buy-real-followers replica-rolex viagra-shop24 winbigprizes cheap-seo-links bitcoin-profits-now adultdating mega-jackpot-city
london-escorts payday4you gambling-tips-daily instant-webcam-chat""".split()
HARMLESS = """stone-bridge-school thelocalbaker quiet-reading-room trains-of-europe birdwatching-club oldmaps openphysics kernel-notes
family-doctor riverside-council talimora bekunos grandmas-kitchen chess-openings violin-lessons
deep-sea-divers tanukimori harbour-office wool-and-thread northern-lights-tours""".split()


def test_most_hosts_outside_the_table_are_judged_rightly(spark):
    urls = [f"https://{name}.test/page/3" for name in SPAM + HARMLESS]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), ()).orderBy("page_id").collect()
    blocked = [r.verdict == "block" for r in got]
    assert sum(blocked[:len(SPAM)]) >= 17 and sum(blocked[len(SPAM):]) <= 2
