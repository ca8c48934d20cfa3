"""User ranks, monitor series, active clients, near names and day-wise deal tables."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import ranking
from kestrel.operators.ranking import rank_nodes
from kestrel.plans import active_clients, amount_quantiles, deal_days, deal_network, monitor_series, near_names
from kestrel.schemas import DEAL_RECORD
from tests.helpers import assert_same, duck

JOBS = {
    "shared spells": (monitor_series.pm_shared_spells_job, monitor_series.PM_SHARED_SPELLS_SQL),
    "gap fill": (monitor_series.pm_gap_fill_job, monitor_series.PM_GAP_FILL_SQL),
    "weekly clients": (active_clients.log_weekly_clients_job, active_clients.LOG_WEEKLY_CLIENTS_SQL),
    "near names": (near_names.name_near_matches_job, near_names.NAME_NEAR_MATCHES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_equals_sql(spark, data_root, folder, name):
    job, sql = JOBS[name]
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql)


def solved_ranks(links: list[tuple[str, str]], damping: float) -> dict[str, float]:
    """The ranks as the solution of their equations."""
    nodes = sorted({n for link in links for n in link})
    place = {n: i for i, n in enumerate(nodes)}
    votes = np.zeros((len(nodes), len(nodes)))
    for a, b in links:
        votes[place[b], place[a]] += 1
    sent = votes.sum(axis=0)
    handed = np.where(sent > 0, votes / np.maximum(sent, 1), 1 / len(nodes))
    shared = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - damping * handed, shared)))


def assert_ranks(got: dict[str, float], expected: dict[str, float]):
    assert got.keys() == expected.keys() and abs(sum(got.values()) - 1) < 1e-3
    assert all(abs(got[n] - r) <= 1e-3 * r for n, r in expected.items())


def test_ranks_solve_their_equations(spark):
    pick = random.Random(2)
    links = [(f"u{pick.randrange(40)}", f"u{pick.randrange(60)}") for _ in range(150)]
    links += [("hub", f"u{k}") for k in range(60)] + [("u1", "hub")] * 9 + [("own", "own")]
    links += [(f"chain{k}", f"chain{k + 1}") for k in range(20)]
    got = rank_nodes(spark.createDataFrame(links, "a string, b string"))
    assert_ranks({r.node: r.rank for r in got.collect()}, solved_ranks(links, 0.85))
    assert rank_nodes(spark.createDataFrame([], "a string, b string")).count() == 0


def test_links_stay_in_place_between_rounds(spark, monkeypatch):
    plans = []

    def saved(df, save=ranking.cut_lineage):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return save(df)

    monkeypatch.setattr(ranking, "cut_lineage", saved)
    monkeypatch.setattr(ranking, "LINKS_TOGETHER", 7, raising=False)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    links = [("hub", f"u{k}") for k in range(60)] + [(f"u{k}", f"u{k * k % 60}") for k in range(50)]
    try:
        got = rank_nodes(spark.createDataFrame(links, "a string, b string")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert_ranks({r.node: r.rank for r in got}, solved_ranks(links, 0.85))
    # Ranks move to the links and to what is received, which moves once.
    assert plans[-1].count("ENSURE_REQUIREMENTS") == 3


def test_user_ranks(spark, odd):
    got = deal_network.deal_user_rank_job(spark, odd)
    votes = duck(odd).sql(
        "SELECT c_id, c_friend_id FROM (SELECT DISTINCT deal_id, c_id, c_friend_id FROM deal_records)"
        " WHERE c_id IS NOT NULL AND c_friend_id IS NOT NULL").fetchall()
    assert_ranks({r.user_id: r["rank"] for r in got.collect()}, solved_ranks(votes, 0.85))


def test_gaps_are_filled_across_blocks_and_years(spark):
    # Made-up readings: a gap over New Year, then one longer than a block of days.
    rows = [(1, 2015, 12, 31, 20, 5.0), (2, 2016, 1, 1, 4, 7.0), (2, 2016, 1, 1, 4, 7.0),
            (3, 2016, 1, 1, 4, 9.0), (4, 2016, 3, 1, 0, 1.0), (5, 2016, 2, 30, 0, 1.0), (6, 2016, 2, 3, 24, 1.0)]
    readings = spark.createDataFrame(
        [(i, "m", *r) for i, *r in rows], "id long, source string, year int, month int, day int, hour int, pm double")
    got = {(r.date, r.hour): (r.pm, r.age) for r in monitor_series.pm_gap_fill(readings).collect()}
    assert len(got) == 4 + 60 * 24 + 1
    new_year = dt.date(2016, 1, 1)
    assert got[new_year, 2] == (5.0, 6) and got[new_year, 3] == (None, None)
    assert got[new_year, 4] == (8.0, 0) and got[new_year, 10] == (8.0, 6)
    assert got[dt.date(2016, 2, 10), 0] == (None, None) and got[dt.date(2016, 3, 1), 0] == (1.0, 0)


def test_near_names_equal_brute_force(spark):
    pick = random.Random(8)
    names = ["".join(pick.choices("aé ü", k=pick.randrange(5))) for _ in range(200)] + [None, "aa", "aaa"]

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return any(short == long[:i] + long[i + 1 :] for i in range(len(long)))

    counts = {n: names.count(n) for n in names if n is not None}
    expected = {(a, b, counts[a], counts[b]) for a in counts for b in counts if a < b and near(a, b)}
    got = near_names.near_matches(spark.createDataFrame([(n,) for n in names], "name string")).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_near_names_move_whole(spark, capsys):
    near_names.near_matches(spark.createDataFrame([("ann",), ("anne",)], "name string")).explain()
    plan = capsys.readouterr().out
    # Once to be counted and once to meet others; their shortened forms stay where they are made.
    assert plan.count("Exchange") == 2 and "Join" not in plan


def deals(spark, *rows):
    """Made-up deals (id, day of January 2026, type, amount)."""
    return spark.createDataFrame(
        [(i, "1", None, t, a, dt.datetime(2026, 1, d, 23, 59)) for i, d, t, a in rows], DEAL_RECORD)


def files(target: str) -> dict[str, float]:
    found = (os.path.join(d, f) for d, _, names in os.walk(target) for f in names if f.endswith(".parquet"))
    return {f: os.path.getmtime(f) for f in found}


def test_loads_change_only_the_days_that_gain_deals(spark, tmp_path):
    target = str(tmp_path / "days")
    first = deals(spark, (1, 1, 1, 5.0), (2, 1, 2, float("nan")), (3, 2, 1, None), (3, 2, 1, None))
    deal_days.merge_load(first, target)
    before = files(target)
    deal_days.merge_load(first, target)
    assert files(target) == before
    deal_days.merge_load(deals(spark, (2, 1, 2, float("nan")), (4, 2, 1, 1.0), (5, 3, 1, 1.0)), target)
    after = files(target)
    assert {f for f in before if f in after} == {f for f in before if "deal_day=2026-01-01" in f}
    rows = deal_days.read_deal_days(spark, target).orderBy("deal_id").collect()
    assert [(r.deal_id, r.deal_day.day) for r in rows] == [(1, 1), (2, 1), (3, 2), (4, 2), (5, 3)]
    assert np.isnan(rows[1].c_amount) and rows[2].c_amount is None


def test_a_load_into_an_empty_table_meets_no_deals(spark, tmp_path, capsys):
    load = deals(spark, (1, 1, 1, 5.0))
    load.join(deal_days.read_deal_days(spark, str(tmp_path / "none")), "deal_id", "left_anti").explain()
    assert "Join" not in capsys.readouterr().out
    deal_days.merge_load(load.where("deal_id > 1"), str(tmp_path / "none"))
    assert deal_days.read_deal_days(spark, str(tmp_path / "none")).count() == 0


def test_quartiles_come_from_daily_summaries(spark, tmp_path):
    target = str(tmp_path / "summaries")
    pick = random.Random(3)
    rows = [(i, 1 + i % 28, i % 2, pick.choice([pick.gauss(0, 50), 7.0])) for i in range(60_000)]
    table = deals(spark, *rows, rows[0], (-1, 3, None, 1.0), (-2, 3, 1, float("nan")))
    amount_quantiles.summarise_days(table, table, target)
    before = files(target)
    late = deals(spark, (-3, 5, 1, 2.0), (-4, 5, 3, 9.0))
    amount_quantiles.summarise_days(table.unionByName(late), late, target)
    assert {f for f in before if f not in files(target)} == {f for f in before if "day=2026-01-05" in f}
    got = {r.c_type: r for r in amount_quantiles.monthly_quartiles(spark, target).collect()}
    assert {t: r.deals for t, r in got.items()} == {0: 30_000, 1: 30_001, 3: 1} and got[3].q25 == 9.0
    for kind in (0, 1):
        amounts = np.array([a for *_, t, a in rows if t == kind])
        for quartile, p in amount_quantiles.QUARTILES.items():
            estimate = got[kind][quartile]
            assert (amounts < estimate).mean() <= p + 0.01 and (amounts <= estimate).mean() >= p - 0.01


def test_clients_count_for_seven_days(spark):
    # Made-up log lines: days without any, and a client who comes back on the eighth day.
    lines = [f'{ip} - - [{day:02}/Feb/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 1'
             for ip, day in (("198.51.100.1", 1), ("198.51.100.1", 8), ("198.51.100.2", 3), ("198.51.100.2", 20))]
    log = spark.createDataFrame([(x,) for x in lines], "value string")
    got = [r.clients for r in active_clients.log_weekly_clients(log).orderBy("day").collect()]
    assert got == [1, 1, 2, 2, 2, 2, 2, 2, 2, 1, 1, 1, 1, 1, 0, 0, 0, 0, 0, 1]
    assert active_clients.log_weekly_clients(log.where(F.lit(False))).count() == 0
