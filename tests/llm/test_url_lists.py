import random
from datetime import datetime, timedelta
from urllib.parse import urlsplit

from lendlens.llm import url_lists

DAY = datetime(2024, 1, 1)


def test_as_of_join_equals_a_replay_of_the_lists(spark):
    rng = random.Random(8)
    hosts = ["a.example.com", "example.com", "b.example.com", "other.org", "x.y.other.org"]
    targets = hosts + ["a.example.com/bad", "other.org/p/q", "org"]
    changes = [(rng.choice(targets), rng.random() < 0.6, DAY + timedelta(days=rng.randrange(300))) for _ in range(60)]
    captures = [(f"http{'s' * (i % 2)}://{rng.choice(hosts)}{rng.choice(['', '/', '/bad/1?x=/p', '/p/q#z', '/P/q/r', ':80'])}",
                 DAY + timedelta(days=rng.randrange(320), hours=rng.randrange(24)), i) for i in range(400)]
    captures += [(None, DAY, -1), ("http://other.org", None, -2), ("", DAY, -3), captures[0], ("not a url", DAY, -4)]
    out = url_lists.check_captures(spark.createDataFrame(captures, "url string, fetched_at timestamp, blocked int"),
                                   spark.createDataFrame([*changes, (None, True, DAY), ("org", None, DAY)],
                                                         "target string, listed boolean, dated timestamp")).collect()
    assert len(out) == len(captures)
    for r in out:
        url, at = r["capture"]["url"], r["capture"]["fetched_at"]
        active = set()
        if url and at:
            for target in targets:
                known = [(d, on) for t, on, d in changes if t == target and d <= at]
                if known and max(known)[1]:
                    active.add(target)
        where = urlsplit((url or "").lower())
        host, path = (where.hostname or ""), where.path.rstrip("/") + "/"
        hit = {t for t in active if (host == t or host.endswith("." + t)) and t != "org" or
               "/" in t and (host + path).startswith(t + "/")}
        assert r["blocked"] == bool(hit) and (not hit or r["blocked_by"] == max(hit, key=lambda t: (len(t), t)))
