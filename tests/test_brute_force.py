"""Jobs without a SQL statement, checked against plain Python over the same small tables."""

import json
import math
import os
import unicodedata
from datetime import timedelta
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from seriesmill import jobs
from seriesmill.plans import observations as obs_plans
from seriesmill.plans.titles import DEFAULT_TERM
from seriesmill.sources import tables
from seriesmill.sources.html import table_cells

NUMBER = (int, float)


def records(spark, data_dir):
    """(snapshot_id, pos, element) of every accepted response, parsed with the json module."""
    out = []
    for r in tables.api_snapshots(spark, data_dir).collect():
        if r["status_code"] != 200 or r["body"] is None:
            continue
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("data"), list):
            out.extend((r["snapshot_id"], i, e) for i, e in enumerate(doc["data"]))
    return out


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    return path


def test_coerce_population(spark, data_dir):
    got = {(r["snapshot_id"], r["pos"]): (r["kind"], r["population"])
           for r in jobs.coerce_population(spark, data_dir).collect()}
    want = {}
    for sid, pos, e in records(spark, data_dir):
        v = e.get("Population", "<absent>") if isinstance(e, dict) else "<absent>"
        if v == "<absent>":
            want[(sid, pos)] = ("absent", None)
        elif v is None:
            want[(sid, pos)] = ("null", None)
        elif isinstance(v, NUMBER) and not isinstance(v, bool):
            want[(sid, pos)] = ("number", int(v))
        else:
            text = str(v)
            plain = text.replace(",", "")
            groups = text.split(",")
            ok = plain.isdigit() and plain.isascii() and (
                len(groups) == 1 or (1 <= len(groups[0]) <= 3 and all(len(g) == 3 for g in groups[1:])))
            want[(sid, pos)] = ("text" if not isinstance(v, bool) else "text", int(plain) if ok else None)
    assert got == want


def test_population_long(spark, data_dir):
    got = {(r["snapshot_id"], r["pos"], r["field"]): r["value"] for r in jobs.population_long(spark, data_dir).collect()}
    want = {}
    for sid, pos, e in records(spark, data_dir):
        for k, v in e.items():
            if v is None:
                text = None
            elif isinstance(v, bool):
                text = "true" if v else "false"
            elif isinstance(v, NUMBER):
                text = str(int(v)) if float(v).is_integer() else repr(float(v))
            elif isinstance(v, str):
                text = v
            else:
                text = None
            want[(sid, pos, k)] = text
    assert {k: v for k, v in got.items() if k in want and want[k] is not None} == \
        {k: v for k, v in want.items() if v is not None}
    assert set(got) == set(want)


def test_snapshot_compare(spark, data_dir):
    snaps = {r["snapshot_id"]: r for r in tables.api_snapshots(spark, data_dir).collect()}
    recs = {}
    for sid, pos, e in records(spark, data_dir):
        ent = e.get("Nation", e.get("Region"))
        year = e.get("ID Year")
        try:
            year = int(year) if year is not None and float(year).is_integer() else None
        except (TypeError, ValueError):
            year = None
        pop = e.get("Population")
        pop = int(pop) if isinstance(pop, NUMBER) and not isinstance(pop, bool) else None
        recs.setdefault(sid, {}).setdefault((ent, year), pop)
    by_ep = {}
    for sid in recs:
        by_ep.setdefault(snaps[sid]["endpoint"], []).append(sid)
    want = set()
    for ep, ids in by_ep.items():
        ids.sort(key=lambda s: (snaps[s]["fetched_at"], s))
        for prev, cur in zip(ids, ids[1:]):
            for key in set(recs[prev]) | set(recs[cur]):
                one_side = (key in recs[prev]) != (key in recs[cur])
                old, new = recs[prev].get(key), recs[cur].get(key)
                if one_side or old != new:
                    want.add((cur, prev, key[0], key[1], old, new))
    got = {(r["snapshot_id"], r["prev_snapshot_id"], r["entity"], r["id_year"], r["old_population"],
            r["new_population"]) for r in jobs.snapshot_compare(spark, data_dir).collect()}
    assert got == want


def test_titles(spark, data_dir):
    cat = {r["series_id"]: r["series_title"] for r in tables.series_catalog(spark, data_dir).collect()}
    norm = {r["series_id"]: r for r in jobs.title_normalize(spark, data_dir).collect()}
    for sid, title in cat.items():
        clean = " ".join(unicodedata.normalize("NFC", title).split())
        assert norm[sid]["clean"] == clean and norm[sid]["lower"] == clean.lower()
        assert norm[sid]["changed"] == (clean != title)
    found = {r["series_id"]: (r["starts"], r["position"]) for r in jobs.title_search(spark, data_dir).collect()}
    want = {}
    for sid, title in cat.items():
        form = "".join(c for c in unicodedata.normalize("NFKD", title) if not unicodedata.combining(c)).casefold()
        if DEFAULT_TERM in form:
            want[sid] = (form.startswith(DEFAULT_TERM), form.index(DEFAULT_TERM))
    assert found == want


def test_listing_times_utc(spark, data_dir):
    zone = ZoneInfo("America/New_York")
    for r in jobs.listing_times_utc(spark, data_dir).collect():
        local = r["modified_at"]
        first = local.replace(tzinfo=zone, fold=0)
        # A skipped wall time moves forward by the gap; an ambiguous one takes the first (daylight) offset.
        if first.astimezone(ZoneInfo("UTC")).astimezone(zone).replace(tzinfo=None) != local:
            first = (local + timedelta(hours=1)).replace(tzinfo=zone, fold=0) - timedelta(hours=1)
        want = first.astimezone(ZoneInfo("UTC")).replace(tzinfo=None)
        assert r["modified_utc"] == want
        assert r["offset_minutes"] == int((local - want).total_seconds() // 60)


def test_approximate_jobs_within_bounds(spark, data_dir):
    obs = tables.observations(spark, data_dir).toPandas()
    values = np.sort(obs["value"].dropna().to_numpy())
    n = len(values)
    for r in jobs.approx_value_quantiles(spark, data_dir).collect():
        lo, hi = np.searchsorted(values, r["approx"], "left"), np.searchsorted(values, r["approx"], "right")
        assert lo <= (r["q"] + 0.01) * n and hi >= (r["q"] - 0.01) * n
    obs["sid"] = obs["series_id"].map(lambda s: None if s is None else s.strip())
    exact = obs.groupby("src_file").agg(rows=("src_file", "size"), distinct=("sid", "nunique"))
    for r in jobs.approx_distinct_series(spark, data_dir).collect():
        assert r["rows"] == exact.loc[r["src_file"], "rows"]
        assert abs(r["distinct"] - exact.loc[r["src_file"], "distinct"]) <= 0.05 * exact.loc[r["src_file"], "distinct"]


def test_sample_series_is_reproducible_and_within_bounds(spark, data_dir):
    a = jobs.sample_series(spark, data_dir)
    b = jobs.sample_series(spark, data_dir)
    rows_a = sorted(map(tuple, a.collect()))
    assert rows_a == sorted(map(tuple, b.collect()))
    n = jobs.quarterly_series(spark, data_dir).count()
    k = len(rows_a)
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    assert len(set((r[0], r[1], r[2]) for r in rows_a)) == k


def test_row_fingerprints_follow_content(spark, data_dir):
    fp = jobs.row_fingerprints(spark, data_dir).toPandas()
    obs = tables.observations(spark, data_dir).toPandas()
    assert len(fp) == len(obs)
    distinct_rows = len(obs.astype(str).drop_duplicates())
    assert fp["fingerprint"].nunique() == distinct_rows


def test_land_api_snapshot(spark, data_dir):
    got = {r["endpoint"]: r for r in jobs.land_api_snapshot(spark, data_dir).collect()}
    snaps = tables.api_snapshots(spark, data_dir).toPandas()
    endpoints = sorted(snaps["endpoint"].unique())
    assert set(got) == set(endpoints)
    for rank, ep in enumerate(endpoints):
        ok = snaps[(snaps.endpoint == ep) & (snaps.status_code == 200) & snaps.body.notna()]
        row = got[ep]
        assert row["object_key"] == f"api/{rank}/api_data.json"
        if ok.empty:
            assert row["body"] is None and not row["valid_json"]
            continue
        best = ok.sort_values(["fetched_at", "snapshot_id"]).iloc[-1]
        assert row["snapshot_id"] == best["snapshot_id"] and row["body"] == best["body"]
        try:
            doc = json.loads(best["body"])
            valid = isinstance(doc, dict) and isinstance(doc.get("data"), list)
        except ValueError:
            valid = False
        assert row["valid_json"] == valid


def test_custom_series_function(spark, data_dir):
    got = jobs.custom_series_function(spark, data_dir).toPandas().sort_values(["series_id", "t"])
    qs = jobs.quarterly_series(spark, data_dir).toPandas().sort_values(["series_id", "t"])
    assert len(got) == len(qs)
    merged = got.merge(qs[["series_id", "t", "rows"]], on=["series_id", "t"])
    assert np.allclose(merged["cell_out"].fillna(-1), np.log(merged["value"].where(merged["value"] > 0)).fillna(-1))
    assert np.allclose(merged["row_out"], merged["value"] * merged["rows"] / (merged["rows"] + 1.0))
    med = merged.groupby("series_id")["value"].transform("median")
    assert np.allclose(merged["group_out"], merged["value"] - med)
    rng = merged.groupby("series_id")["value"].transform(lambda s: s.rolling(4, min_periods=1).apply(
        lambda x: x.max() - x.min()))
    assert np.allclose(merged["frame_out"], rng)


def test_html_table_cells():
    # Made-up page with two tables, header cells and nested markup.
    html = ("<html><body><table><tr><th>a</th><th>b</th></tr><tr><td>1</td><td><b>2</b> x</td></tr></table>"
            "<p>text</p><table><tr><td>z</td></tr></table></body></html>")
    assert table_cells(html) == [(0, 0, 0, "a"), (0, 0, 1, "b"), (0, 1, 0, "1"), (0, 1, 1, "2 x"), (1, 0, 0, "z")]


def test_series_report_default_row(spark, data_dir):
    rows = obs_plans.series_report(tables.observations(spark, data_dir)).collect()
    obs = tables.observations(spark, data_dir).toPandas()
    obs = obs[obs.period != "Q05"]
    hit = obs[(obs.series_id.map(lambda s: s.strip() if s else s) == "QPS99999011")
              & (obs.period.map(lambda s: s.strip() if s else s) == "Q01")]
    if hit.empty:
        assert rows == []
    else:
        best = hit.sort_values(["value", "year"], ascending=[False, True], na_position="last").iloc[0]
        assert rows[0]["year"] == best["year"]
