"""Map layers against plain-Python readings of the shapes and the rent classes."""

import html
import json
import math
import os
import re

import pyarrow.parquet as pq
from rentwatch.plans import queries as Q


def parse_wkt(text):
    kind, body = re.match(r"\s*([A-Z]+)\s*(.*)", text, re.S).groups()
    nested = re.sub(r"(-?[0-9.]+)\s+(-?[0-9.]+)", r"[\1,\2]", body).replace("(", "[").replace(")", "]")
    coords = json.loads(nested)
    return {"type": "Polygon" if kind == "POLYGON" else "MultiPolygon", "coordinates": coords}


def rounded(v, digits, sep=False):
    """Both acceptable renderings of ``v``: exact midpoints may round either way."""
    from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

    q = Decimal(1).scaleb(-digits)
    out = {format(v, f"{',' if sep else ''}.{digits}f")}
    for mode in (ROUND_HALF_UP, ROUND_HALF_EVEN):
        out.add(format(Decimal(repr(float(v))).quantize(q, rounding=mode), f"{',' if sep else ''}.{digits}f"))
    return out


def close(a, b):
    if isinstance(a, list):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=0, abs_tol=1e-9)
    return a == b


def test_point_features_properties(spark, sf0001):
    detail = {r.listing_id: r for r in Q.listing_detail(spark, sf0001).collect()}
    short = {r.listing_id: r.licencia_corta for r in Q.licence_short_text(spark, sf0001).collect()
             if str(r.snapshot_date) == "2026-06-24"}
    feats = {r.listing_id: (r.layer, json.loads(r.feature)) for r in Q.listing_point_features(spark, sf0001).collect()}
    assert set(feats) == set(detail)

    def f(v, s=""):
        return {"—"} if v is None else {r + s for r in rounded(float(v), 0, sep=True)}

    for lid, (layer, feat) in feats.items():
        d = detail[lid]
        assert layer == d.categoria
        assert feat["geometry"] == {"type": "Point", "coordinates": [d.longitude, d.latitude]}
        p = feat["properties"]
        label = html.escape(d.name if d.name else str(lid))[:60]
        assert p["Anuncio"] == f"<a href='https://www.airbnb.com/rooms/{lid}' target='_blank'>{label}</a>"
        assert (p["Barrio"], p["Tipo"], p["Situación"], p["Licencia"]) == (d.barrio_label, d.room_type, d.categoria, short[lid])
        assert p["Precio/noche"] in f(d.price, " $")
        assert p["Noches mín."] in f(d.minimum_nights) and p["Plazas"] in f(d.accommodates)
        assert p["Anuncios del host"] in f(d.anuncios_host)
        if d.hutb_num is None:
            assert "HUTB en registro" not in p
        else:
            assert p["HUTB en registro"] == ("sí" if d.hutb_en_registro else "no")
            assert p["Distancia registro"] in f(d.hutb_distancia_m, " m")
            assert p["Hosts mismo HUTB"] in f(d.n_hosts_misma_licencia)
