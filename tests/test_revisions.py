"""Window sampling, repeated deliveries and parent chains."""

import random

from wordshift.operators import revisions as R
from tests.conftest import rows

SCHEMA = "page_id BIGINT, rev_id BIGINT, t STRING"


def revs(spark, data):
    return spark.createDataFrame(data, SCHEMA).selectExpr("page_id", "rev_id", "cast(t as timestamp_ntz) as ts")


def test_windows_end_before_the_end(spark):
    from datetime import datetime
    df = revs(spark, [(1, 1, "2026-12-20 00:00:00"), (1, 2, "2027-01-05 00:00:00"), (1, 3, "2027-02-01 00:00:00")])
    got = R.sample_revisions(df, end=datetime(2027, 1, 1))
    # The last window starting before the end is kept whole; later windows are not.
    assert sorted(r.rev_id for r in got.collect()) == [1]


def test_conflicts_are_quarantined(spark):
    df = spark.createDataFrame(
        [(1, "a", None), (1, "a", None), (2, "b", 1), (2, "c", 1), (3, None, None)],
        "rev_id BIGINT, editor STRING, size_bytes BIGINT")
    clean, conflicts = R.split_conflicts(df)
    assert rows(clean) == [(1, "a", None), (3, None, None)]
    assert rows(conflicts) == [(2, 2)]


def brute_roots(links):
    ids = set(links)
    out = {}
    for r in links:
        seen, cur, depth = set(), r, 0
        while True:
            p = links[cur][1]
            if p is None or p == 0 or p == cur or p not in ids:
                out[r] = (cur, depth, links[cur][0])
                break
            if cur in seen:
                out[r] = (None, None, None)
                break
            seen.add(cur)
            cur, depth = p, depth + 1
    return out


def test_chain_roots_match_walking_the_links(spark):
    rng = random.Random(3)
    links = {}
    for r in range(1, 400):
        parent = rng.choice([None, 0, r, 9999] + [rng.randint(1, r - 1)] * 6 if r > 1 else [None])
        links[r] = (r % 7, parent)
    # A long chain and a cycle with a tail leading into it.
    for r in range(1000, 1300):
        links[r] = (5, r - 1 if r > 1000 else None)
    links.update({2000: (6, 2002), 2001: (6, 2000), 2002: (6, 2001), 2003: (6, 2002)})
    data = [(r, page, parent) for r, (page, parent) in links.items()]
    data += data[:20]  # repeated deliveries
    df = spark.createDataFrame(data, "rev_id BIGINT, page_id BIGINT, parent_id BIGINT")
    got = {r.rev_id: (r.root_id, r.depth, r.root_page_id) for r in R.chain_roots(df).collect()}
    assert got == brute_roots(links)
