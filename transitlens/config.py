"""Project constants that act as default parameters of the operators."""

from __future__ import annotations

# Priority ("target") routes of the city's service plan.
TARGET_ROUTES: tuple[str, ...] = (
    "14", "15", "17", "22", "23", "24", "26", "28", "29", "31", "33", "42", "44", "45", "111",
)

# Service years used to fit models and to hold out for evaluation.
TRAIN_YEARS: tuple[int, ...] = (2020, 2021, 2022, 2023, 2024)
HOLDOUT_YEARS: tuple[int, ...] = (2025, 2026)

# Delay bounds (minutes) for rows that models learn from.
MODEL_DELAY_MIN = -30.0
MODEL_DELAY_MAX = 60.0

# Local time zone of the service; live feed instants are converted to it.
SERVICE_TIME_ZONE = "America/New_York"

# Municipality whose stops are assigned to neighbourhoods.
CITY_MUNICIPALITY = "Harborview"

# Earth radius used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6371.0

# Names of the landed tables.
TABLES = (
    "arrival_events",
    "ridership_counts",
    "live_feed",
    "transit_stops",
    "transit_routes",
    "neighborhood_zones",
    "census_areas",
    "rider_survey",
)
