"""Rent pivots and the flagship mart against a plain-Python computation over the raw tables."""

import datetime as dt
import json
import math
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from rentwatch.plans import queries as Q

METRICS = {"b37xv8wcjh": "rent_price_monthly", "5ibudgqbrb": "rent_price_per_m2"}


def contract_ok(payload: str) -> bool:
    try:
        v = json.loads(payload)
    except ValueError:
        return False
    if not isinstance(v, dict) or "dims" not in v or "values" not in v:
        return False
    dims = v["dims"]
    if not isinstance(dims, list) or len(dims) < 2:
        return False
    if not all(isinstance(d, dict) for d in dims[:2]) or dims[0].get("id") != "dim0" or dims[1].get("id") != "dim1":
        return False
    cells = v["values"]
    if not isinstance(cells, list):
        return False
    return all(isinstance(c, dict) and {"dim0", "dim1", "value"} <= set(c) for c in cells[:5])


def index(tree) -> dict:
    out = {}

    def walk(nodes):
        for n in nodes or []:
            if not isinstance(n, dict):
                continue
            if n.get("id") is not None:
                out[n["id"]] = (n.get("type"), n.get("label"))
            walk(n.get("values"))

    walk(tree.get("values"))
    return out


def staged_rent_rows(folder: str) -> pd.DataFrame:
    cubes = pq.read_table(os.path.join(folder, "rent_cubes.parquet")).to_pylist()
    good = [c for c in cubes if contract_ok(c["payload"])]
    latest = {}
    for c in good:
        k = (c["stat_id"], c["_snapshot_date"])
        if k not in latest or (c["_loaded_at"], c["file_name"]) > (latest[k]["_loaded_at"], latest[k]["file_name"]):
            latest[k] = c
    newest = max(c["_snapshot_date"] for c in latest.values())
    rows = []
    for c in latest.values():
        if c["_snapshot_date"] != newest:
            continue
        v = json.loads(c["payload"])
        periods, places = index(v["dims"][0]), index(v["dims"][1])
        for cell in v["values"]:
            pid, tid, val = cell.get("dim0"), cell.get("dim1"), cell.get("value")
            tok = pid.split("_")[2] if pid and len(pid.split("_")) > 2 else None
            try:
                start = dt.datetime.strptime(tok, "%Y-%m-%dT%H:%M:%SZ").date() if tok else None
            except ValueError:
                start = None
            rows.append({
                "metric": METRICS.get(c["stat_id"], c["stat_id"]),
                "period_type": periods.get(pid, (None, None))[0],
                "start": start,
                "territory_id": tid,
                "territory_type": places.get(tid, (None, None))[0],
                "value": float(val) if isinstance(val, (int, float)) else None,
            })
    return pd.DataFrame(rows)


def pivot(rows: pd.DataFrame, territory_type: str) -> dict:
    sel = rows[(rows.territory_type == territory_type) & (rows.period_type == "Trimestre")]
    out = {}
    for (tid, start), g in sel.groupby(["territory_id", "start"], dropna=False):
        def best(m):
            vals = g[(g.metric == m)].value.dropna()
            return None if vals.empty else float(vals.max())
        out[(tid, None if pd.isna(start) else start)] = (best("rent_price_monthly"), best("rent_price_per_m2"))
    return out


@pytest.fixture(scope="module")
def rent_rows(sf001):
    return staged_rent_rows(sf001)


def test_rent_quarter_matches_brute_force(spark, sf001, rent_rows):
    got = {(r.barrio_id, r.quarter_start): (r.rent_price_monthly, r.rent_price_per_m2)
           for r in Q.rent_quarter(spark, sf001).collect()}
    assert got == pivot(rent_rows, "Barri")


def test_rent_district_quarter_matches_brute_force(spark, sf001, rent_rows):
    got = {(r.distrito_id, r.quarter_start): (r.rent_price_monthly, r.rent_price_per_m2)
           for r in Q.rent_district_quarter(spark, sf001).collect()}
    assert got == pivot(rent_rows, "Districte")
