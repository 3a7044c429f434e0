"""Not-modified captures against a plain search for the latest earlier response."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from trustpanel.llm.revisits import canonical_url, resolve_revisits

SCHEMA = ("record_id string, record_type string, url string, captured_at timestamp, status int, payload_digest string, "
          "headers array<struct<name:string,value:string>>, page string")


def test_canonical_urls(spark):
    same = ["http://www.Example.com:80/a/?b=2&a=1#top", "https://example.com/a?a=1&b=2&utm_source=x", " https://user@example.com/a?a=1&&b=2"]
    rows = [(u,) for u in [*same, "http://example.com:8080", "http://example.com/a?ref=main", "not a url", None]]
    got = [r[0] for r in spark.createDataFrame(rows, "u string").coalesce(1).select(canonical_url(F.col("u"))).collect()]
    assert got == ["example.com/a?a=1&b=2"] * 3 + ["example.com:8080", "example.com/a?ref=main", None, None]


@pytest.mark.parametrize("slot", ["hour", "week"])
def test_latest_earlier_response(spark, slot):
    rng, start, rows = random.Random(4), datetime(2024, 1, 1), []
    for i in range(400):
        kind = rng.choice(["response", "revisit", "revisit"])
        at = None if i % 97 == 0 else start + timedelta(hours=rng.randrange(3000))
        rows.append((f"{i:03}", kind, rng.choice(["http://a.org/", "https://www.a.org", "http://b.org/x"]), at,
                     rng.choice([200, 200, 404]) if kind == "response" else 304, None, [("ETag", rng.choice(['"v"', 'W/"v"', '"w"'])), ("Content-Length", str(i)), ("X", kind)], "p"))
    rows.append(("null", "revisit", None, start, 304, None, None, None))
    got = {r["record_id"]: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA), slot=slot).collect()}
    page = lambda url: url and url.split("//")[1].removeprefix("www.").rstrip("/")
    for name, kind, url, at, _, _, headers, _ in rows:
        if kind != "revisit":
            continue
        earlier = [r for r in rows if r[1] == "response" and r[4] == 200 and r[3] and at and r[3] < at and page(r[2]) == page(url)]
        r = got.pop(name)
        if not earlier:
            assert (r["outcome"], r["response_id"], r["headers"]) == ("no_response", None, None)
            continue
        best = max(earlier, key=lambda x: (x[3], x[0]))
        agree = dict(best[6])["ETag"].removeprefix("W/") == dict(headers)["ETag"].removeprefix("W/")
        assert (r["response_id"], r["outcome"]) == (best[0], "resolved" if agree else "changed")
        if agree:
            assert {h["name"]: h["value"] for h in r["headers"]} == {"ETag": dict(headers)["ETag"], "Content-Length": dict(best[6])["Content-Length"], "X": "revisit"}
    assert not got


def test_no_rows(spark):
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
