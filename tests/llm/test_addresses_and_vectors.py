"""Address rules and inner-product search against brute force."""

from __future__ import annotations

import random

from labcat.llm.cover_tree_search import top_products
from labcat.llm.url_rules import judge_addresses

RULES = [("allow", "com", "/"), ("block", "a.com", "/x/"), ("allow", "w.a.com", "/x/"), ("block", "a.com", "/x/y")]


def test_longest_rule_wins(spark):
    expected = {
        "http://A.com/x/1": ("a.com", "/x/1", "a.com/x/", "block"),
        "http://w.a.com/x/1?q": ("w.a.com", "/x/1", "w.a.com/x/", "allow"),
        "http://v.a.com/x/yes#t": ("v.a.com", "/x/yes", "a.com/x/y", "block"),
        "http://ba.com/x/": ("ba.com", "/x/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "block"),
        "a.com/x/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    rows = [(url, "taken", "kept") for url in [*expected, *expected]]
    got = judge_addresses(spark.createDataFrame(rows, "url string, verdict string, active string"), RULES, default="block").collect()
    assert len(got) == 2 * len(expected)
    assert all((r.host, r.path, r.rule, r.verdict, r.active) == (*expected[r.url], "kept") for r in got)


def test_products_match_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, [rng.randrange(-9, 9) for _ in range(6)]) for i in range(700)]
    rows += [(900, [1, 2]), (901, [3, 4]), (902, None), (903, [])]
    vectors = spark.createDataFrame([*rows, rows[3]], "vec_id long, vector array<long>")
    got = sorted(tuple(r) for r in top_products(vectors.where("vec_id % 50 = 0"), vectors, rows_per_block=256).collect())
    expected = []
    for query, mine in rows:
        if query % 50 == 0:
            others = [(-sum(a * b for a, b in zip(mine, v, strict=True)), i) for i, v in rows if v and len(v) == len(mine) and i != query]
            expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(others)[:5], 1)]
    assert got == sorted(expected)
