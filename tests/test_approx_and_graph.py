"""Approximate queries against exact answers, and graph algorithms against
brute force on small inputs."""

import math
import random
from collections import Counter, defaultdict

import numpy as np

from accesslens.operators import affinity, approx, graph, sessions, traffic
from accesslens.operators.parse import accepted_lines, parse_access_log
from accesslens.sources.tables import ip_ranges, log_lines


def _access(spark, data_root):
    folder = f"{data_root}/sf0.01"
    return parse_access_log(log_lines(spark, folder), ip_ranges(spark, folder)).cache()


def test_approx_distinct_within_bounds(spark, data_root):
    access = _access(spark, data_root)
    exact = {(r.day, r.cms_id): r.visitors for r in traffic.distinct_visitors_per_video(access).collect()}
    est = approx.approx_distinct_visitors(access).collect()
    assert len(est) == len(exact)
    close = sum(1 for r in est if abs(r.visitors - exact[(r.day, r.cms_id)]) <= 0.05 * exact[(r.day, r.cms_id)])
    assert close >= 0.95 * len(est)
    assert all(r.visitors <= r.requests for r in est)


def test_approx_quantiles_within_rank_error(spark, data_root):
    access = _access(spark, data_root)
    values = defaultdict(list)
    for r in access.select("day", "cms_type", "traffic").collect():
        values[(r.day, r.cms_type)].append(r.traffic)
    for r in approx.approx_traffic_quantiles(access).collect():
        vals = sorted(values[(r.day, r.cms_type)])
        n = len(vals)
        assert r.n == n
        for p, got in ((50, r.p50), (95, r.p95), (99, r.p99)):
            target = math.ceil(p * n / 100)
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions and min(abs(pos - target) for pos in positions) <= max(1, 0.01 * n)


def test_heavy_videos_bounds(spark, data_root):
    access = _access(spark, data_root)
    counts = Counter((r.day, r.cms_id) for r in access.where("cms_type = 'video'").select("day", "cms_id").collect())
    totals = Counter()
    for (day, _), c in counts.items():
        totals[day] += c
    got = {(r.day, r.cms_id): r.est_times for r in approx.approx_heavy_videos(access).collect()}
    for key, c in counts.items():
        share = c / totals[key[0]]
        if share >= 0.01:
            assert key in got and abs(got[key] - c) <= 0.001 * totals[key[0]]
        if share < 0.009:
            assert key not in got


def brute_pagerank(edges, d=0.85):
    nodes = sorted({s for s, _, _ in edges} | {t for _, t, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(float)
    for s, _, w in edges:
        out[s] += w
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[t], idx[s]] += w / out[s]
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = sum(r[idx[v]] for v in nodes if out[v] == 0)
        r = (1 - d) / n + d * (m @ r + dangling / n)
    return {v: r[idx[v]] for v in nodes}


def test_pagerank_matches_dense_iteration(spark):
    rnd = random.Random(3)
    edges = [(rnd.randrange(30), rnd.randrange(40), rnd.randrange(1, 5)) for _ in range(120)]
    edges = [(s, t, w) for s, t, w in edges if s != t]
    df = spark.createDataFrame(edges, "src long, dst long, weight long")
    got = {r.node: r.score for r in graph.pagerank(df, tolerance=1e-12).collect()}
    want = brute_pagerank(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[k] - want[k]) for k in want) < 1e-8


def test_co_visits_match_brute_force_with_small_blocks(spark):
    rnd = random.Random(11)
    visits = {(f"d{rnd.randrange(3)}", f"ip{rnd.randrange(8)}", rnd.randrange(25)) for _ in range(400)}
    df = spark.createDataFrame(sorted(visits), "day string, ip string, cms_id long")
    got = {(r.video_a, r.video_b): r.together for r in affinity.co_visit_counts(df, 3, block_size=4).collect()}
    members = defaultdict(set)
    for day, ip, vid in visits:
        members[(day, ip)].add(vid)
    pairs = Counter()
    for vids in members.values():
        vids = sorted(vids)
        for i in range(len(vids)):
            for j in range(i + 1, len(vids)):
                pairs[(vids[i], vids[j])] += 1
    assert got == {k: v for k, v in pairs.items() if v >= 3}


def brute_edges(rows, gap=1800):
    from datetime import datetime, timezone

    by_ip = defaultdict(list)
    for ip, time, cms_type, cms_id in rows:
        try:
            ts = datetime.strptime(time, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc).timestamp()
        except (TypeError, ValueError):
            continue
        if len(time) != 19:
            continue
        by_ip[ip].append((ts, cms_type, cms_id))
    edges = Counter()
    for items in by_ip.values():
        items.sort(key=lambda x: x[0])
        session, last, sessions = -1, None, []
        for ts, cms_type, cms_id in items:
            if last is None or ts - last > gap:
                session += 1
            last = ts
            sessions.append((session, ts, cms_type, cms_id))
        videos = sorted((s, ts, cid) for s, ts, t, cid in sessions if t == "video")
        for (s1, _, a), (s2, _, b) in zip(videos, videos[1:]):
            if s1 == s2 and a != b:
                edges[(a, b)] += 1
    return edges


def test_transition_edges_match_brute_force(spark, data_root):
    from accesslens.operators.sessions import transition_edges

    folder = f"{data_root}/sf0.01"
    access = parse_access_log(log_lines(spark, folder), ip_ranges(spark, folder))
    rows = [tuple(r) for r in access.select("ip", "time", "cms_type", "cms_id").collect()]
    got = {(r.src, r.dst): r.weight for r in transition_edges(access, chunk=600).collect()}
    assert got == dict(brute_edges(rows))


def test_transitions_read_the_log_few_times(spark, data_root):
    edges = sessions.transition_edges(accepted_lines(log_lines(spark, f"{data_root}/sf0.001")))
    plan = edges._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") <= 4


def test_sessions_do_not_depend_on_the_chunks(spark):
    random.seed(5)
    rows = [(f"10.0.0.{random.randrange(3)}", f"2024-05-0{1 + s // 86400} {s // 3600 % 24:02}:{s // 60 % 60:02}:{s % 60:02}", "video", s % 7, 1)
            for s in random.choices(range(200_000), k=300)]
    access = spark.createDataFrame(rows, "ip string, time string, cms_type string, cms_id long, traffic long")
    for gap in (60, 1800):
        found = [Counter(map(tuple, sessions.sessionize_visits(access, gap, chunk).collect())) for chunk in (1, 900, 7200)]
        assert found[0] == found[1] == found[2] and len(found[0]) > 3
