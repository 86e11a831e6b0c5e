"""Market settings: the constants that tie the engine to one city's feeds.

Everything that names a city, a statistic id or a threshold lives here, so a
second market is a second ``Market`` value rather than a code change.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Market:
    city: str = "Barcelona"
    # Paths of feed tables kept outside the market's folder, by feed; None where
    # the market has no such feed (only ``rent_cubes`` may be missing).
    feeds: dict[str, str | None] = field(default_factory=dict)
    # Statistics-office municipality code of the city (first five digits of a
    # census-district code).
    municipality: str = "08019"
    # City bounding box used to validate registry coordinates (inclusive).
    lon_range: tuple[float, float] = (2.0, 2.3)
    lat_range: tuple[float, float] = (41.3, 41.5)
    # Rent portal statistic ids and the metric names they publish.
    metric_ids: dict = field(
        default_factory=lambda: {
            "b37xv8wcjh": "rent_price_monthly",
            "5ibudgqbrb": "rent_price_per_m2",
        }
    )
    # Licence numbers at or above this value do not exist in the register.
    max_valid_hutb: int = 79_999
    # Minimum stay (nights) that makes a listing a seasonal let.
    seasonal_min_nights: int = 31
    # Mean Earth radius in metres for great-circle distances.
    earth_radius_m: float = 6_371_008.8
    entire_home: str = "Entire home/apt"
    # Scrape, registry and rent dates the scorecards are taken at.
    scorecard_listings_at: dt.date = dt.date(2026, 3, 21)
    scorecard_registry_at: dt.date = dt.date(2025, 12, 31)
    scorecard_rent_quarter: dt.date = dt.date(2026, 1, 1)
    # Anchors for before/after-2024 rent growth.
    growth_anchors: tuple[dt.date, dt.date, dt.date] = (
        dt.date(2022, 1, 1),
        dt.date(2024, 1, 1),
        dt.date(2026, 1, 1),
    )
    # Statistics-office periods for the district scorecard.
    dwellings_at: dt.date = dt.date(2025, 11, 1)
    dwellings_base: dt.date = dt.date(2020, 8, 1)
    # Listing scrape shown on the map, and the transition matrix endpoints.
    detail_at: dt.date = dt.date(2026, 6, 24)
    transitions_from: dt.date = dt.date(2025, 9, 14)
    transitions_to: dt.date = dt.date(2026, 6, 24)
    # Base quarter of the rebased city series.
    rebase_start: dt.date = dt.date(2020, 7, 1)
    rebase_end: dt.date = dt.date(2020, 9, 30)


DEFAULT_MARKET = Market()

# Accepted room types of the listing site.
ROOM_TYPES = ("Entire home/apt", "Private room", "Shared room", "Hotel room")

# Licence classes, in the order they are tested.
LICENSE_TYPES = (
    "hutb",
    "registro_nacional_turistico",
    "registro_nacional_no_turistico",
    "exempt",
    "sin_licencia",
    "otra",
)

# Compliance categories (display labels kept in the source language).
CAT_VALID = "Licencia turística válida"
CAT_NONEXISTENT = "HUTB inexistente"
CAT_SEASONAL = "Temporada (31+ noches)"
CAT_UNREGISTERED = "HUTB no registrado en BCN / otra dirección"
CAT_NO_LICENCE = "Corta estancia sin licencia turística"
CAT_VANISHED = "Desaparecido"
CATEGORIES = (CAT_VALID, CAT_NONEXISTENT, CAT_SEASONAL, CAT_UNREGISTERED, CAT_NO_LICENCE)
IRREGULAR = (CAT_NONEXISTENT, CAT_UNREGISTERED, CAT_NO_LICENCE)

# Regional licence prefixes that count as a valid tourist licence when they
# follow the "Regional registration number" label.
REGIONAL_PREFIXES = ("HB", "HS", "H", "ATB", "AJ", "LLB", "PB")

# Shared-licence pattern labels, in the order they are tested.
PATTERNS = (
    "1. Nº inexistente",
    "2. Varios hosts a más de 1 km (copiada)",
    "3. Mismo host, varios pisos enteros en el mismo edificio",
    "4. Varios hosts, mismo sitio (¿mismo piso duplicado?)",
    "5. Habitaciones del mismo piso (plausible)",
    "6. Otros",
)

# City series names.
SERIES_RENT = "Alquiler €/m² (media de barrios)"
SERIES_REGISTRY = "Licencias HUT (registro municipal)"
SERIES_DWELLINGS = "Viviendas turísticas anunciadas (INE)"

# Freshness limits in days (warn, error) per raw feed.
FRESHNESS_LIMITS = {
    "listing_snapshots": (100, 130),
    "calendar_days": (100, 130),
    "area_feature_files": (100, 130),
    "rent_cubes": (7, 30),
    "registry_files": (100, 130),
    "dwelling_counts": (200, 400),
}

# Registry columns, in the order the loaded table carries them.
REGISTRY_COLUMNS = (
    "N_EXPEDIENT", "CODI_DISTRICTE", "NOM_DISTRICTE", "CODI_BARRI", "NOM_BARRI",
    "TIPUS_CARRER", "CARRER", "TIPUS_NUM", "NUM1", "LLETRA1", "NUM2", "LLETRA2",
    "BLOC", "PORTAL", "ESCALA", "PIS", "PORTA", "NUMERO_REGISTRE_GENERALITAT",
    "NUMERO_PLACES", "LONGITUD_X", "LATITUD_Y",
)
