"""Licence check and compliance categories against a plain-Python computation."""

import math
import os
import re
import unicodedata

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from compare import duckdb_rows, duckdb_with_feeds
from rentwatch.plans import queries as Q

STAGED_FACTS = """
WITH raw AS (
    SELECT *, row_number() OVER (PARTITION BY CAST(id AS BIGINT), _snapshot_date ORDER BY _loaded_at DESC, md5(concat_ws(chr(1), coalesce(host_id, chr(2)), coalesce(name, chr(2)), coalesce(host_since, chr(2)), coalesce(neighbourhood_cleansed, chr(2)), coalesce(neighbourhood_group_cleansed, chr(2)), coalesce(latitude, chr(2)), coalesce(longitude, chr(2)), coalesce(property_type, chr(2)), coalesce(room_type, chr(2)), coalesce(accommodates, chr(2)), coalesce(bedrooms, chr(2)), coalesce(beds, chr(2)), coalesce(price, chr(2)), coalesce(minimum_nights, chr(2)), coalesce(maximum_nights, chr(2)), coalesce(availability_30, chr(2)), coalesce(availability_60, chr(2)), coalesce(availability_90, chr(2)), coalesce(availability_365, chr(2)), coalesce(number_of_reviews, chr(2)), coalesce(first_review, chr(2)), coalesce(last_review, chr(2)), coalesce(review_scores_rating, chr(2)), coalesce(instant_bookable, chr(2)), coalesce(license, chr(2))))) AS rn
    FROM listing_snapshots
)
SELECT CAST(id AS BIGINT) AS listing_id, _snapshot_date AS snapshot_date,
       coalesce(c.barrio_id, '') AS barrio_id,
       CASE WHEN regexp_full_match(host_id, '[+-]?[0-9]+') THEN TRY_CAST(host_id AS BIGINT) END AS host_id,
       room_type,
       CASE WHEN regexp_full_match(accommodates, '[+-]?[0-9]+') THEN TRY_CAST(accommodates AS INTEGER) END AS accommodates,
       CASE WHEN regexp_full_match(minimum_nights, '[+-]?[0-9]+') THEN TRY_CAST(minimum_nights AS INTEGER) END AS minimum_nights,
       license,
       CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(latitude AS DOUBLE) END AS latitude,
       CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(longitude AS DOUBLE) END AS longitude
FROM raw LEFT JOIN area_crosswalk AS c ON raw.neighbourhood_cleansed = c.airbnb_neighbourhood
WHERE rn = 1
"""


def uint(text, hi):
    if text is None or not re.fullmatch(r"[0-9]+", text):
        return None
    v = int(text)
    return v if v <= hi else None


def dec(text):
    if text is None:
        return None
    t = text.replace(",", ".", 1)
    if not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


def key(s, wildcard):
    if wildcard:
        s = s.replace("?", ".")
    s = unicodedata.normalize("NFKD", s)
    s = re.sub(r"[^A-Za-z.]" if wildcard else r"[^A-Za-z]", "", s)
    return s.lower()


def haversine(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(math.sqrt(min(1.0, h)))


def register_rows(folder):
    """The loaded register rows; how files are read has tests of its own."""
    rows = Q.registry_file_load(SparkSession.getActiveSession(), folder).collect()
    return [dict(zip(["path", "snapshot_date", *Q.R.REGISTRY_COLUMNS], r)) for r in rows]


def expected_register(folder):
    """Staged register rows with their neighbourhood, as plain dicts."""
    cw = pq.read_table(os.path.join(folder, "area_crosswalk.parquet")).to_pylist()
    by_code = {c["codi_barri"]: c["barrio_id"] for c in cw}
    keys = [(key(c["nom_barri_oficial"], False), c["barrio_id"]) for c in cw]
    staged = []
    for c in register_rows(folder):
        if not c["N_EXPEDIENT"]:
            continue
        lic = c["NUMERO_REGISTRE_GENERALITAT"]
        m = re.fullmatch(r"HUTB-?([0-9]+)", lic) if lic is not None else None
        staged.append({
            "expediente": c["N_EXPEDIENT"],
            "snapshot_date": c["snapshot_date"],
            "hutb_num": uint(m.group(1), 4294967295) if m else None,
            "codi_barri": uint(c["CODI_BARRI"], 255),
            "nom_barri": c["NOM_BARRI"] or None,
            "plazas": uint(c["NUMERO_PLACES"], 65535),
        })
    names = {}
    for s in staged:
        n = s["nom_barri"]
        if n is not None and n not in names:
            pat = re.compile(key(n, True))
            hits = [b for k, b in keys if pat.fullmatch(k)]
            names[n] = min(hits) if hits else None
    for s in staged:
        s["barrio_id"] = by_code.get(s["codi_barri"]) or names.get(s["nom_barri"])
    return staged


def expected_check(folder):
    cw = pq.read_table(os.path.join(folder, "area_crosswalk.parquet")).to_pylist()
    by_code = {c["codi_barri"]: c["barrio_id"] for c in cw}
    keys = [(key(c["nom_barri_oficial"], False), c["barrio_id"]) for c in cw]
    staged = []
    for c in register_rows(folder):
        if not c["N_EXPEDIENT"]:
            continue
        lic = c["NUMERO_REGISTRE_GENERALITAT"]
        m = re.fullmatch(r"HUTB-?([0-9]+)", lic) if lic is not None else None
        staged.append({
            "snapshot_date": c["snapshot_date"],
            "hut_registro": lic,
            "hutb_num": uint(m.group(1), 4294967295) if m else None,
            "codi_barri": uint(c["CODI_BARRI"], 255),
            "nom_barri": c["NOM_BARRI"] or None,
            "plazas": uint(c["NUMERO_PLACES"], 65535),
            "longitude": dec(c["LONGITUD_X"]),
            "latitude": dec(c["LATITUD_Y"]),
        })
    names = {}
    for s in staged:
        n = s["nom_barri"]
        if n is not None and n not in names:
            pat = re.compile(key(n, True))
            hits = [b for k, b in keys if pat.fullmatch(k)]
            names[n] = min(hits) if hits else None
    licences = {}
    for s in staged:
        s["barrio_id"] = by_code.get(s["codi_barri"]) or names.get(s["nom_barri"])
        if s["hutb_num"] is None:
            continue
        k = (s["snapshot_date"], s["hutb_num"])
        licences.setdefault(k, []).append(s)

    def least(rows, col):
        vals = [r[col] for r in rows if r[col] is not None]
        return min(vals) if vals else None

    reg = {k: {c: least(v, c) for c in ("barrio_id", "plazas", "longitude", "latitude")} for k, v in licences.items()}
    reg_dates = sorted({k[0] for k in reg})
    cols, facts = duckdb_rows(duckdb_with_feeds(folder), STAGED_FACTS)
    facts = [dict(zip(cols, f)) for f in facts]
    usage = {}
    for f in facts:
        m = re.search(r"HUTB-?([0-9]+)", f["license"] or "")
        f["hutb_num"] = uint(m.group(1), 4294967295) if m else None
        if f["hutb_num"] is not None:
            usage.setdefault((f["snapshot_date"], f["hutb_num"]), []).append(f["host_id"])
    out = {}
    for f in facts:
        lic = f["license"]
        n = f["hutb_num"]
        if n is not None:
            t = "hutb"
        elif lic is not None and "ESFCTU" in lic:
            t = "registro_nacional_turistico"
        elif lic is not None and "ESFCNT" in lic:
            t = "registro_nacional_no_turistico"
        elif lic is not None and "exempt" in lic.lower():
            t = "exempt"
        elif not lic:
            t = "sin_licencia"
        else:
            t = "otra"
        rs = max((d for d in reg_dates if d <= f["snapshot_date"]), default=None)
        r = reg.get((rs, n)) if n is not None else None
        en = None if n is None else r is not None
        same = None if r is None or r["barrio_id"] is None or f["barrio_id"] is None else r["barrio_id"] == f["barrio_id"]
        dist = None
        if r is not None and None not in (f["longitude"], f["latitude"], r["longitude"], r["latitude"]):
            dist = haversine(f["longitude"], f["latitude"], r["longitude"], r["latitude"])
        hosts = usage.get((f["snapshot_date"], n), [])
        regional = lic is not None and re.search(r"Regional registration number<br />(HB|HS|H|ATB|AJ|LLB|PB)-?[0-9]", lic)
        mn = f["minimum_nights"]
        if t == "hutb" and en and same:
            cat = "Licencia turística válida"
        elif t != "hutb" and regional:
            cat = "Licencia turística válida"
        elif t == "hutb" and (n == 0 or n > 79999):
            cat = "HUTB inexistente"
        elif t != "hutb" and mn is not None and mn >= 31:
            cat = "Temporada (31+ noches)"
        elif t == "hutb":
            cat = "HUTB no registrado en BCN / otra dirección"
        else:
            cat = "Corta estancia sin licencia turística"
        out[(f["listing_id"], f["snapshot_date"])] = {
            "barrio_id": f["barrio_id"], "host_id": f["host_id"], "room_type": f["room_type"],
            "longitude": f["longitude"], "latitude": f["latitude"],
            "license_type": t, "hutb_num": n, "registry_snapshot": rs, "hutb_en_registro": en,
            "hutb_mismo_barrio": same, "hutb_distancia_m": dist,
            "hutb_plazas_registro": r["plazas"] if r else None,
            "n_anuncios_misma_licencia": len(hosts),
            "n_hosts_misma_licencia": len({h for h in hosts if h is not None}),
            "categoria": cat,
        }
    return out


def test_licence_check_and_categories(spark, sf001):
    want = expected_check(sf001)
    check = {(r.listing_id, r.snapshot_date): r.asDict() for r in Q.listing_licence_check(spark, sf001).collect()}
    cats = {(r.listing_id, r.snapshot_date): r.categoria for r in Q.compliance_categories(spark, sf001).collect()}
    assert set(check) == set(want) == set(cats)
    for k, w in want.items():
        g = check[k]
        for col, v in w.items():
            if col in ("longitude", "latitude"):
                # Carried for the map checks only; the licence check has no coordinates.
                continue
            if col == "categoria":
                assert cats[k] == v, (k, cats[k], v)
            elif col == "hutb_distancia_m" and v is not None:
                assert math.isclose(g[col], v, rel_tol=1e-9, abs_tol=1e-6), (k, col)
            else:
                assert g[col] == v, (k, col, g[col], v)
