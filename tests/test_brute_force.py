"""Jobs without reference SQL, checked against plain pandas/numpy recomputations.

Each test collects the job's input (a Spark result already compared with SQL
elsewhere) and recomputes the answer the slow, obvious way.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from costlens.operators.unit_root import unit_root
from costlens.plans import build, decisions, investigate, peer, review
from costlens.sources.tables import Tables

KEYS = ["org", "site", "article", "uom"]


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def detected(spark, mid_dir):
    return build.detected(Tables(spark, mid_dir)).toPandas()


def rank_ok(values: np.ndarray, got: float, q: float, slack: float) -> bool:
    """`got` is a value whose rank lies within slack * n of ceil(q * n)."""
    xs = np.sort(values)
    n = len(xs)
    target = math.ceil(q * n)
    lo = np.searchsorted(xs, got, side="left") + 1
    hi = np.searchsorted(xs, got, side="right")
    return lo <= hi and lo - slack * n <= target <= hi + slack * n


def test_impact_quantiles_are_within_rank_bound(spark, mid_dir, detected):
    got = investigate.impact_quantiles(spark, mid_dir).toPandas().set_index("org")
    d = detected[detected["map_dollar_impact"].notna()]
    for org, grp in d.groupby("org"):
        x = grp["map_dollar_impact"].abs().to_numpy()
        assert got.loc[org, "n"] == len(x)
        for q, col in [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")]:
            assert rank_ok(x, got.loc[org, col], q, 0.005)


def test_decision_latency_quantiles_are_within_rank_bound(spark, mid_dir):
    log = build.decisions_log(Tables(spark, mid_dir)).toPandas()
    got = decisions.decision_latency_quantiles(spark, mid_dir).toPandas().set_index("salesorg_id")
    day0 = pd.to_datetime(log["soh_date"])
    hours = (pd.to_datetime(log["posting_dt"]) - day0).dt.total_seconds() / 3600.0
    log = log.assign(hours=hours)
    for org, grp in log.groupby("salesorg_id"):
        x = grp["hours"].to_numpy()
        assert got.loc[org, "n"] == len(x)
        assert rank_ok(x, got.loc[org, "p50"], 0.5, 0.01)
        assert rank_ok(x, got.loc[org, "p90"], 0.9, 0.01)


def test_approx_anomalous_sites_close_to_exact(spark, mid_dir, detected):
    got = investigate.approx_anomalous_sites(spark, mid_dir).toPandas()
    d = detected[detected["map_spread_z"].abs() > 2].copy()
    d["week"] = pd.to_datetime(d["day"]).dt.to_period("W-SUN").dt.start_time.dt.date
    exact = d.groupby(["org", "article", "week"]).agg(sites=("site", "nunique"), rows=("site", "size"))
    got = got.set_index(["org", "article", "week"]).sort_index()
    assert len(got) == len(exact)
    joined = got.join(exact, rsuffix="_exact")
    assert (joined["rows"] == joined["rows_exact"]).all()
    assert ((joined["sites"] - joined["sites_exact"]).abs() <= 0.05 * joined["sites_exact"] + 1e-9).all()


def test_site_breakdown_and_ends_match_pandas(spark, mid_dir, detected):
    got = investigate.site_breakdown(spark, mid_dir).toPandas()
    anomalous = detected[detected["map_spread_z"].abs() > 2]
    busiest = (
        anomalous.groupby(["org", "article", "day"]).size().reset_index(name="n")
        .sort_values(["n", "org", "article", "day"], ascending=[False, True, True, True]).iloc[0]
    )
    rows = anomalous[(anomalous["org"] == busiest["org"]) & (anomalous["article"] == busiest["article"])
                     & (anomalous["day"] == busiest["day"])]
    want = rows.groupby("site").agg(qty=("qty", "sum"), mean_z=("map_spread_z", "mean"),
                                    impact=("map_dollar_impact", "sum")).reset_index()
    want = want.sort_values(["qty", "site"], ascending=[False, True]).reset_index(drop=True)
    assert list(got["site"]) == list(want["site"])
    assert np.allclose(got["impact"], want["impact"])
    ends = investigate.ranked_site_ends(spark, mid_dir, n=3).toPandas()
    top = ends[ends["end"] == "top"].sort_values("rank")
    bottom = ends[ends["end"] == "bottom"].sort_values("rank")
    assert list(top["site"]) == list(want["site"][:3])
    assert list(bottom["site"]) == list(want["site"][-3:])
    assert list(bottom["rank"]) == list(range(len(want) - 2, len(want) + 1))


def test_signed_breadth_matches_pandas(spark, mid_dir, detected):
    got = investigate.signed_breadth(spark, mid_dir, org="1005", article="100003").toPandas()
    rows = detected[(detected["org"] == "1005") & (detected["article"] == "100003")]
    z = rows["map_spread_z"]
    want = rows.assign(up=(z > 2).astype(int), down=(z < -2).astype(int)).groupby(
        ["day", "description"]).agg(up=("up", "sum"), down=("down", "sum"),
                                    impact=("map_dollar_impact", "sum")).reset_index()
    merged = got.merge(want, on=["day", "description"])
    assert len(merged) == len(want) == len(got)
    assert (merged["breadth"] == merged["up"] - merged["down"]).all()
    assert np.allclose(merged["impact_x"], merged["impact_y"])


def test_anomaly_runs_match_a_loop(spark, mid_dir, detected):
    runs = peer.anomaly_runs(spark, mid_dir).toPandas()
    d = detected[detected["map_spread_z"].abs() > 2].sort_values(KEYS + ["day"])
    expected = []
    for key, grp in d.groupby(KEYS):
        prev = None
        for r in grp.itertuples():
            if prev is not None and (r.day - prev).days == 1:
                expected[-1]["days"] += 1
                expected[-1]["last_day"] = r.day
            else:
                expected.append({"key": key, "first_day": r.day, "last_day": r.day, "days": 1})
            prev = r.day
    assert len(runs) == len(expected)
    assert sorted(runs["days"]) == sorted(e["days"] for e in expected)


def test_review_drilldown_pooled_figures_match_pandas(spark, mid_dir):
    view = build.view(Tables(spark, mid_dir)).toPandas()
    drill = review.article_drilldown(spark, mid_dir).toPandas()
    site_rows = view[view["level"] == "Site"]
    moved = (site_rows["qty"].fillna(0) * site_rows["map_diff"].fillna(0)).abs()
    flagged = site_rows[(site_rows["map_z_score"].abs() >= 2) & (moved >= 100)]
    busiest = (flagged.groupby(["org", "article", "day"]).size().reset_index(name="n")
               .sort_values(["n", "org", "article", "day"], ascending=[False, True, True, True]).iloc[0])
    same = site_rows[(site_rows["org"] == busiest["org"]) & (site_rows["article"] == busiest["article"])]
    sites = set(flagged[(flagged["org"] == busiest["org"]) & (flagged["article"] == busiest["article"])
                        & (flagged["day"] == busiest["day"])]["site"])
    others = same[~same["site"].isin(sites)]
    assert set(drill["site"]) == sites
    assert len(drill) == len(same[same["site"].isin(sites)])
    if len(others):
        want_map = others["value"].sum() / others["qty"].sum() if others["qty"].sum() else None
        assert drill["others_map"].iloc[0] == pytest.approx(want_map)


def recomputed_test(y, constant):
    """Points, lags and t-ratio of an augmented Dickey-Fuller test, one least-squares fit after the other."""

    def fit(lags, skipped):
        change = np.diff(y)
        x = np.column_stack([y[skipped:-1], *[change[skipped - k : len(change) - k] for k in range(1, lags + 1)]]
                            + [np.ones(len(change) - skipped)] * constant)
        v = change[skipped:]
        beta = np.linalg.lstsq(x, v, rcond=None)[0]
        return v, x, beta, ((v - x @ beta) ** 2).sum()

    most = min(math.ceil(12 * (len(y) / 100) ** 0.25), len(y) // 2 - constant - 1)
    scores = []
    for lags in range(most + 1):
        v, x, _, rss = fit(lags, most)
        scores.append(len(v) * math.log(rss / len(v)) + 2 * x.shape[1])
    lags = int(np.argmin(scores))
    v, x, beta, rss = fit(lags, lags)
    error = math.sqrt(rss / (len(v) - np.linalg.matrix_rank(x)) * np.linalg.pinv(x.T @ x)[0, 0])
    return len(v), lags, beta[0] / error


@pytest.mark.parametrize("constant", [True, False])
def test_unit_root_statistics_and_lags_match_least_squares(constant):
    """Made-up autoregressive series: with a root, without one, and with changes that depend on earlier ones."""
    noise = np.random.default_rng(4).normal(size=(60, 90))
    series = np.zeros_like(noise)
    for t in range(3, 90):
        series[:20, t] = series[:20, t - 1] + noise[:20, t]
        series[20:40, t] = 0.5 * series[20:40, t - 1] + noise[20:40, t]
        series[40:, t] = 0.4 * series[40:, t - 1] + 0.5 * series[40:, t - 3] + noise[40:, t]
    t_stat, gamma, lags, used = unit_root(series, constant)
    for k, y in enumerate(series):
        n, chosen, t = recomputed_test(y, constant)
        assert (used[k], lags[k]) == (n, chosen) and t_stat[k] == pytest.approx(t, rel=1e-8)
    assert lags[40:].mean() > lags[20:40].mean() and t_stat[20:40].mean() < t_stat[:20].mean() - 2
    assert np.all(np.isnan(unit_root(np.ones((2, 40)), constant)[0]))


def log_binomial_ll(x, y, a, b):
    eta = a + b * x
    if np.any((eta >= 0) & (y == 0)) or np.any(eta > 0):
        return -math.inf
    return float((y * eta + (1 - y) * np.log1p(-np.exp(np.minimum(eta, -1e-300)))).sum())


def grid_best(x, y, a, b, width=2.0, rounds=12):
    """Best log-likelihood on ever finer grids around (a, b)."""
    best = (log_binomial_ll(x, y, a, b), a, b)
    for _ in range(rounds):
        for ga in np.linspace(best[1] - width, best[1] + width, 41):
            for gb in np.linspace(best[2] - width, best[2] + width, 41):
                v = log_binomial_ll(x, y, ga, gb)
                if v > best[0]:
                    best = (v, ga, gb)
        width /= 4
    return best[0]


def assert_maximum(rows_pdf, fit):
    """The likelihood is concave, so no better point near the fit means none anywhere."""
    x, y = rows_pdf["x"].to_numpy(), rows_pdf["y"].to_numpy()
    assert fit["converged"]
    assert fit["log_likelihood"] == pytest.approx(log_binomial_ll(x, y, fit["a"], fit["b"]), rel=1e-9)
    assert grid_best(x, y, fit["a"], fit["b"]) <= fit["log_likelihood"] + 1e-6


def test_record_schema_round_trips_the_log_columns(spark, mid_dir):
    fields = {r["field"]: r for r in decisions.record_schema_inference(spark, mid_dir).collect()}
    assert set(fields) == {
        "soh_date", "article", "site", "salesorg_id", "posting_dt",
        "resolution_description", "adjustment_description", "comment",
    }
    assert all(r["load_type"] == "string" for r in fields.values())
    assert fields["comment"]["null_records"] >= 0


def test_spread_history_lags_match_pandas_shift(spark, mid_dir):
    hist = peer.peer_spread_history(spark, mid_dir).toPandas().sort_values(KEYS + ["day"])
    g = hist.groupby(KEYS, dropna=False)
    for col in ["value", "org_map", "peer_sales", "peer_units", "map_spread_z", "spread_upper"]:
        want = g[col].shift(1)
        got = hist[f"lag_{col}"]
        both = want.notna() | got.notna()
        assert np.allclose(got[both], want[both], equal_nan=True)
    pct = hist["map"] / hist["lag_map"] - 1
    ok = hist["lag_map"].notna() & (hist["lag_map"] != 0) & hist["map"].notna()
    assert np.allclose(hist.loc[ok, "map_perc_diff"], pct[ok])
    upper = hist["asp_spread_ma"] + 2 * hist["spread_std"]
    ok = upper.notna()
    assert np.allclose(hist.loc[ok, "asp_spread_upper"], upper[ok])


def test_trim_keys_lets_padded_stock_lines_find_their_article(spark, mid_dir):
    key = ["day", "org", "site", "article", "uom"]
    plain = peer.peer_spread_detection(spark, mid_dir).select(*key)
    trimmed = peer.peer_spread_detection(spark, mid_dir, trim_keys=True).select(*key)
    assert plain.exceptAll(trimmed).count() == 0
    stock = Tables(spark, mid_dir).stock().toPandas()
    known = set(Tables(spark, mid_dir).articles().toPandas()["Article"])
    in_scope = stock[stock["salesorg_id"].isin(["1005", "1030", "1060", "2010", "2030"])
                     & stock["article"].notna()]
    in_scope = in_scope.assign(trimmed=in_scope["article"].str.lstrip("0"),
                               uom=in_scope["article_uom"].fillna(""))
    keys = lambda df, col: set(zip(df["soh_date"], df["salesorg_id"], df["site"], df[col], df["uom"]))
    padded = in_scope[in_scope["article"].str.startswith("0") & in_scope["trimmed"].isin(known)]
    plain_keys = keys(in_scope[in_scope["article"].isin(known)], "article")
    extra = keys(padded, "trimmed") - plain_keys
    assert extra
    assert trimmed.count() == plain.count() + len(extra)


def test_series_history_trims_zeros_and_marks_anomalies(spark, mid_dir, detected):
    first = detected[detected["map_spread_z"].abs() >= 2].sort_values(KEYS + ["day"]).iloc[0]
    got = investigate.series_history(
        spark, mid_dir, site=first["site"], article="00" + first["article"]
    ).toPandas()
    want = detected[(detected["site"] == first["site"])
                    & (detected["article"].str.lstrip("0") == first["article"].lstrip("0"))]
    want = want.sort_values(["day", "org", "uom"]).reset_index(drop=True)
    assert list(zip(got["day"], got["org"], got["uom"])) == list(zip(want["day"], want["org"], want["uom"]))
    flags = want["map_spread_z"].abs().ge(2).fillna(False)
    assert list(got["anomalous"]) == list(flags)
    assert np.allclose(got["map_spread_z"], want["map_spread_z"], equal_nan=True)


def test_top_cost_jumps_match_pandas(spark, mid_dir, detected):
    d = detected
    rose = (d["map"] / d["lag_map"].where(d["lag_map"] != 0)) > 1.1
    jumps = d[(d["map_spread_z"].abs() > 2) & rose.fillna(False) & (d["org_sales"] > 0)]
    day = jumps.groupby("day").size().idxmax()
    want = jumps[jumps["day"] == day].assign(_abs=lambda x: x["map_dollar_impact"].abs())
    want = want.sort_values(["_abs", "org", "site", "article", "uom"],
                            ascending=[False, True, True, True, True]).head(100)
    got = investigate.top_cost_jumps(spark, mid_dir, day=day).toPandas()
    assert list(zip(got["org"], got["site"], got["article"], got["uom"])) == list(
        zip(want["org"], want["site"], want["article"], want["uom"]))


def drilldown_rows(spark, mid_dir):
    rows, subject = review.drilldown(Tables(spark, mid_dir))
    return rows.toPandas(), subject.first()["day"]


def test_drilldown_panels_match_pandas(spark, mid_dir):
    drill, day = drilldown_rows(spark, mid_dir)
    series = review.site_timeseries(spark, mid_dir).toPandas().set_index(["site", "day"]).sort_index()
    want = drill.groupby(["site", "day"]).agg(
        map_sum=("map", "sum"), impact=("movement_impact", "sum"),
        qty=("qty", "sum"), value=("value", "sum"), postings=("net_posting", "sum"),
    ).sort_index()
    assert len(series) == len(want)
    for col in ["map_sum", "impact", "qty", "value", "postings"]:
        assert np.allclose(series[col], want[col])
    net = review.net_impact_by_site(spark, mid_dir).toPandas().set_index("site").sort_index()
    on_day = drill[drill["day"] == day]
    want_net = on_day.groupby("site")["movement_impact"].sum().sort_index()
    assert list(net.index) == list(want_net.index)
    assert np.allclose(net["impact"], want_net)


@pytest.mark.parametrize("measure,width", [("movement_impact", 1231.0), ("map_diff", 0.26)])
def test_impact_histogram_matches_pandas(spark, mid_dir, measure, width):
    drill, day = drilldown_rows(spark, mid_dir)
    got = review.impact_histogram(spark, mid_dir, measure=measure).toPandas()
    x = drill[(drill["day"] == day) & drill[measure].notna()]
    zero, pos, neg = ("$0", ">$0", "<$0") if measure == "map_diff" else ("0", ">0", "<0")
    signs = np.where(x[measure] == 0, zero, np.where(x[measure] > 0, pos, neg))
    want = x.assign(bin=np.floor(x[measure] / width).astype("int64"), sign=signs).groupby(
        ["bin", "sign", "site"]).size()
    got_counts = got.set_index(["bin", "sign", "site"])["count"]
    assert got_counts.sort_index().to_dict() == want.sort_index().to_dict()


def test_review_turnaround_by_department_within_rank_bound(spark, mid_dir):
    t = Tables(spark, mid_dir)
    current = build.current_decisions(t).toPandas()
    hier = t.hierarchy().toPandas()
    dept = (hier.assign(department=hier["DepartmentDescription"].fillna(""))
            .groupby(["Article", "SalesOrg"])["department"].max().reset_index()
            .rename(columns={"Article": "article", "SalesOrg": "salesorg_id"}))
    current = current.merge(dept, on=["article", "salesorg_id"], how="left")
    current["department"] = current["department"].fillna("")
    hours = (pd.to_datetime(current["posting_dt"]) - pd.to_datetime(current["soh_date"])).dt.total_seconds() / 3600
    current = current.assign(hours=hours)
    got = decisions.review_turnaround_by_department(spark, mid_dir).toPandas().set_index(["org", "department"])
    assert len(got) == current.groupby(["salesorg_id", "department"]).ngroups
    for (org, department), grp in current.groupby(["salesorg_id", "department"]):
        x = grp["hours"].to_numpy()
        assert got.loc[(org, department), "n"] == len(x)
        assert rank_ok(x, got.loc[(org, department), "p50"], 0.5, 0.01)
        assert rank_ok(x, got.loc[(org, department), "p90"], 0.9, 0.01)
