"""Common paths through the web site, against a search that lists every path of every visit."""

import random
from collections import defaultdict
from itertools import groupby

from kestrel.plans import common_paths


def plain_paths(requests: list[tuple[str, int, str]]) -> dict[str, int]:
    """Common paths of requests (client, second, page)."""
    visits, latest = [], {}
    for ip, at, page in sorted(requests):
        if ip not in latest or at - latest[ip] > 1800:
            visits.append([])
        latest[ip] = at
        visits[-1].append(page)
    containing = defaultdict(set)
    for k, pages in enumerate(visits):
        steps = [page for page, _ in groupby(pages)]
        for i in range(len(steps)):
            for j in range(i + 2, len(steps) + 1):
                containing[" ".join(steps[i:j])].add(k)
    return {path: len(found) for path, found in containing.items() if len(found) > 1}


def test_paths_equal_brute_force(spark):
    # Made-up log lines: two busy clients, visits across hours, and requests of the same second.
    pick = random.Random(5)
    requests = []
    for client in range(12):
        at = 1_000
        for _ in range(150 if client < 2 else 12):
            at += pick.choice([0, 1, 40, 900, 1800, 1801, 4000])
            requests.append((f"198.51.100.{client}", at, pick.choice(["/", "/a", "/b", "/b?x=1"])))
    pick.shuffle(requests)
    lines = [
        f'{ip} - - [01/Jan/1970:{at // 3600 % 24:02}:{at // 60 % 60:02}:{at % 60:02} +0000] "GET {page} HTTP/1.1" 200 5'
        for ip, at, page in requests
        if at < 86_400
    ]
    lines += ["", '198.51.100.1 - - [01/Jan/1970:00:20:00 +0000] "GET /cut', ' x "GET / HTTP/1.1" 200 5']
    expected = plain_paths([(ip, at, page.split("?")[0]) for ip, at, page in requests if at < 86_400])
    got = common_paths.log_common_paths(spark.createDataFrame([(x,) for x in lines], "value string"))
    rows = got.collect()
    assert len(rows) == len(expected) and {r.path: r.visits for r in rows} == expected
    assert max(path.count(" ") for path in expected) > 3


def test_steps_are_counted_in_one_reading(spark, capsys):
    # Made-up log lines: a copy, a page that is repeated in the next hour, a pause, and no line at all.
    seen = [("00:50", "/a"), ("00:50", "/a"), ("01:10", "/a"), ("01:20", "/b"), ("02:30", "/b"), ("02:40", "/c")]
    lines = [f'198.51.100.1 - - [01/Jan/1970:{at}:00 +0000] "GET {page} HTTP/1.1" 200 5' for at, page in seen]
    steps = common_paths.visit_steps(spark.createDataFrame([(x,) for x in [*lines, None]], "value string"))
    assert sorted(tuple(r)[1:] for r in steps.collect()) == [
        (1, 1, "/a", None), (1, 2, "/b", "/a"), (2, 3, "/b", None), (2, 4, "/c", "/b")]
    steps.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert plan.count("Scan") == 1 and plan.count("ReusedExchange") == 1


def test_no_lines_give_no_paths(spark):
    assert common_paths.log_common_paths(spark.createDataFrame([], "value string")).count() == 0
