"""Compliance and register aggregates against plain-Python computations."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from rentwatch.operators import analytics as A
from rentwatch.plans import queries as Q
from rentwatch.plans.pipeline import Pipeline
from test_licence_bruteforce import expected_check, expected_register, haversine

CATS = ["Licencia turística válida", "HUTB inexistente", "Temporada (31+ noches)",
        "HUTB no registrado en BCN / otra dirección", "Corta estancia sin licencia turística"]
IRREGULAR = {CATS[1], CATS[3], CATS[4]}


@pytest.fixture(scope="module")
def want(sf001):
    return expected_check(sf001)


def approx_rows(got, exp):
    assert set(got) == set(exp)
    for k in exp:
        for a, b in zip(got[k], exp[k]):
            assert (a is None and b is None) or (isinstance(b, float) and math.isclose(a, b, abs_tol=1e-9)) or a == b, (k, got[k], exp[k])


def test_category_mix(spark, sf001, want):
    counts = Counter((k[1], w["categoria"]) for k, w in want.items())
    totals = Counter(k[1] for k in want)
    exp = {k: (n, 100.0 * n / totals[k[0]]) for k, n in counts.items()}
    got = {(r.snapshot_date, r.categoria): (r.anuncios, r.pct) for r in Q.category_mix(spark, sf001).collect()}
    approx_rows(got, exp)


def test_category_transitions(spark, sf001, want):
    a = {k[0]: w["categoria"] for k, w in want.items() if k[1] == dt.date(2025, 9, 14)}
    b = {k[0]: w["categoria"] for k, w in want.items() if k[1] == dt.date(2026, 6, 24)}
    cnt = Counter((c, b.get(i, "Desaparecido")) for i, c in a.items())
    exp = {(d, h): (cnt.get((d, h), 0),) for d in CATS for h in CATS + ["Desaparecido"]}
    got = {(r.categoria_desde, r.categoria_hasta): (r.anuncios,) for r in Q.category_transitions(spark, sf001).collect()}
    approx_rows(got, exp)


def test_unregistered_summary(spark, sf001, want):
    exp = defaultdict(lambda: [0, 0, 0])
    for k, w in want.items():
        e = exp[k[1]]
        e[0] += w["hutb_num"] is not None
        e[1] += w["hutb_en_registro"] is True
        e[2] += w["hutb_en_registro"] is False
    got = {r.snapshot_date: (r.con_hutb, r.en_registro, r.no_en_registro) for r in Q.unregistered_licence_summary(spark, sf001).collect()}
    approx_rows(got, {d: tuple(v) for d, v in exp.items()})


def test_shared_licence_patterns(spark, sf001, want):
    newest = max(k[1] for k in want)
    groups = defaultdict(list)
    for k, w in want.items():
        if k[1] == newest and w["license_type"] == "hutb":
            groups[w["hutb_num"]].append(w)
    pats = Counter()
    listings = Counter()
    for num, rows in groups.items():
        if len(rows) < 2:
            continue
        hosts = len({r["host_id"] for r in rows if r["host_id"] is not None})
        ent = sum(r["room_type"] == "Entire home/apt" for r in rows)
        lons = [r["longitude"] for r in rows if r["longitude"] is not None]
        lats = [r["latitude"] for r in rows if r["latitude"] is not None]
        dist = haversine(min(lons), min(lats), max(lons), max(lats)) if lons and lats else None
        if num == 0 or num > 79999:
            p = "1. Nº inexistente"
        elif hosts > 1 and dist is not None and dist > 1000:
            p = "2. Varios hosts a más de 1 km (copiada)"
        elif hosts == 1 and dist is not None and dist <= 350 and ent >= 2:
            p = "3. Mismo host, varios pisos enteros en el mismo edificio"
        elif hosts > 1 and dist is not None and dist <= 350:
            p = "4. Varios hosts, mismo sitio (¿mismo piso duplicado?)"
        elif ent <= 1:
            p = "5. Habitaciones del mismo piso (plausible)"
        else:
            p = "6. Otros"
        pats[p] += 1
        listings[p] += len(rows)
    got = {r.patron: (r.licencias, r.anuncios) for r in Q.shared_licence_patterns(spark, sf001).collect()}
    approx_rows(got, {p: (pats[p], listings[p]) for p in pats})


def test_barrio_scorecard_low_threshold(spark, sf001, want):
    at, reg_at = dt.date(2026, 3, 21), dt.date(2025, 12, 31)
    p = Pipeline(spark, sf001)
    rent = {r.barrio_id: r.rent_price_per_m2 for r in p.rent_quarter.collect() if r.quarter_start == dt.date(2026, 1, 1)}
    labels = {r.barrio_id: r.barrio_label for r in p.geography.collect()}
    barrios = defaultdict(set)
    for s in expected_register(sf001):
        if s["hutb_num"] is not None and s["snapshot_date"] == reg_at:
            barrios[s["hutb_num"]].add(s["barrio_id"])
    # Each licence counts for the least neighbourhood among its case files.
    lic = Counter(min((b for b in bs if b is not None), default=None) for bs in barrios.values())
    rows = defaultdict(list)
    for k, w in want.items():
        if k[1] == at:
            rows[w["barrio_id"]].append(w)
    exp = {}
    for b, rs in rows.items():
        n = len(rs)
        if n < 3:
            continue
        l = lic.get(b, 0)
        exp[b] = (labels.get(b), rent.get(b), n,
                  100.0 * sum(r["categoria"] == CATS[2] for r in rs) / n,
                  100.0 * sum(r["categoria"] in IRREGULAR for r in rs) / n,
                  l, n / l if l else None)
    got = {r.barrio_id: tuple(r)[1:] for r in A.barrio_scorecard(p.categories_wide, p.geography, p.rent_quarter,
                                                                  p.licences, min_listings=3).collect()}
    approx_rows(got, exp)


def test_register_totals(spark, sf001):
    staged = [s for s in expected_register(sf001) if s["barrio_id"]]
    per = defaultdict(lambda: (set(), set(), []))
    for s in staged:
        e, h, pl = per[(s["barrio_id"], s["snapshot_date"])]
        e.add(s["expediente"])
        if s["hutb_num"] is not None:
            h.add(s["hutb_num"])
        pl.append(s["plazas"])
    exp = {k: (len(e), len(h), sum(x for x in pl if x is not None) if any(x is not None for x in pl) else None)
           for k, (e, h, pl) in per.items()}
    got = {(r.barrio_id, r.snapshot_date): (r.expedientes, r.licencias_hutb, r.plazas) for r in Q.registry_barrio(spark, sf001).collect()}
    approx_rows(got, exp)
    trend = defaultdict(lambda: [0, None])
    for (b, d), (n, _, pl) in exp.items():
        trend[d][0] += n
        if pl is not None:
            trend[d][1] = (trend[d][1] or 0) + pl
    got_t = {r.snapshot_date: (r.licencias, r.plazas) for r in Q.registry_trend(spark, sf001).collect()}
    approx_rows(got_t, {d: tuple(v) for d, v in trend.items()})
