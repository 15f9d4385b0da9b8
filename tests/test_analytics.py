"""Daily summaries and statistics against plain-Python computations."""

import statistics
from collections import defaultdict

from delaylake.operators import daily, merge, stats
from delaylake.session import read_table


def _history(spark, tables_dir):
    return merge.delay_history(read_table(spark, tables_dir, "page_fetches"))


def _by_train_day(rows):
    g = defaultdict(list)
    for r in rows:
        g[(r.train_no, r.date)].append(r)
    return g


def test_history_latest_fetch_wins(spark, tables_dir):
    pages = read_table(spark, tables_dir, "page_fetches")
    from delaylake.operators import series

    long_rows = series.fetch_long_rows(pages).collect()
    best = {}
    for r in long_rows:
        k = (r.train_no, r.date, r.station_seq)
        if k not in best or (r.fetched_at, r.fetch_id) > (best[k].fetched_at, best[k].fetch_id):
            best[k] = r
    got = {(r.train_no, r.date, r.station_seq): (r.station, r.delay_min, r.fetch_id)
           for r in merge.delay_history(pages).collect()}
    assert got == {k: (v.station, v.delay_min, v.fetch_id) for k, v in best.items()}


def test_train_daily_delay(spark, tables_dir):
    h = _history(spark, tables_dir)
    expected = {}
    for k, rs in _by_train_day(h.collect()).items():
        vals = [r for r in rs if r.delay_min is not None]
        final = max(vals, key=lambda r: r.station_seq).delay_min if vals else None
        expected[k] = (len(vals), max((r.delay_min for r in vals), default=None),
                       statistics.fmean([r.delay_min for r in vals]) if vals else None, final)
    got = {(r.train_no, r.date): (r.stations_reported, r.max_delay, r.mean_delay, r.final_delay)
           for r in daily.train_daily_delay(h).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        g = got[k]
        assert g[0] == v[0] and g[1] == v[1] and g[3] == v[3]
        assert (g[2] is None and v[2] is None) or abs(g[2] - v[2]) < 1e-9


def _quantile(sorted_vals, q):
    pos = (len(sorted_vals) - 1) * q
    lo, hi = int(pos), min(int(pos) + 1, len(sorted_vals) - 1)
    return sorted_vals[lo] + (sorted_vals[hi] - sorted_vals[lo]) * (pos - lo)


def test_exact_and_approx_quantiles(spark, tables_dir):
    h = _history(spark, tables_dir)
    vals = defaultdict(list)
    for r in h.collect():
        if r.delay_min is not None:
            vals[r.train_no].append(r.delay_min)
    exact = {r.train_no: r for r in stats.exact_delay_quantiles(h).collect()}
    approx = {r.train_no: r for r in stats.approx_delay_quantiles(h).collect()}
    assert exact.keys() == vals.keys() == approx.keys()
    for t, v in vals.items():
        v.sort()
        n = len(v)
        assert exact[t].n == n and exact[t].max_delay == v[-1]
        assert abs(exact[t].p50 - _quantile(v, 0.5)) < 1e-9
        assert abs(exact[t].p90 - _quantile(v, 0.9)) < 1e-9
        for q, got in ((0.5, approx[t].p50), (0.9, approx[t].p90)):
            target = (n - 1) * q
            ranks = [i for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n + 1


def test_streaks(spark, tables_dir):
    d = daily.train_daily_delay(_history(spark, tables_dir))
    late = defaultdict(set)
    for r in d.collect():
        if r.final_delay is not None and r.final_delay > 60:
            late[r.train_no].add(r.date)
    expected = set()
    import datetime as dt

    for t, days in late.items():
        for day in days:
            if day - dt.timedelta(days=1) in days:
                continue
            end = day
            while end + dt.timedelta(days=1) in days:
                end += dt.timedelta(days=1)
            n = (end - day).days + 1
            if n >= 2:
                expected.add((t, day, end, n))
    assert {tuple(r) for r in daily.delay_streaks(d).collect()} == expected


def test_lagged_precip_correlation(spark, data_dir):
    import datetime as dt

    from delaylake.operators import weather as weather_ops

    root = f"{data_dir}/sf0.001"
    d = daily.train_daily_delay(_history(spark, root))
    w = weather_ops.weather_history(read_table(spark, root, "weather_responses"))
    got = {r.train_no: r for r in stats.lagged_precip_correlation(d, w).collect()}
    precip = {(r.train_no, r.date): r.precipitation_sum for r in w.collect()}
    pairs = defaultdict(list)
    for r in d.collect():
        p = precip.get((r.train_no, r.date - dt.timedelta(days=1)))
        if r.final_delay is not None and p is not None:
            pairs[r.train_no].append((p, r.final_delay))
    assert set(got) == set(pairs)
    for t, xy in pairs.items():
        assert got[t].n == len(xy)
        if got[t].corr is not None:
            xs, ys = zip(*xy)
            assert abs(got[t].corr - statistics.correlation(xs, ys)) < 1e-9


def test_delays_of_a_day_are_shuffled_once(spark, data_dir):
    found = daily.train_daily_delay(_history(spark, f"{data_dir}/sf0.001"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
