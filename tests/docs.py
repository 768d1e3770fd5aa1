"""Forecast documents made up for the tests (not real service output)."""

import json

HOUR_KEYS = ["time", "temp_c", "wind_dir"]


def hour(day: str, h: int) -> dict:
    return {"time": f"{day} {h:02d}:00", "temp_c": 10.5 + h, "wind_dir": "N", "condition": {"text": "x"}}


def day(date: str, hours: int | None, astro: bool = True) -> dict:
    out = {"date": date}
    if astro:
        out["astro"] = {"sunrise": "06:00 AM", "moon_illumination": 50}
    if hours is not None:
        out["hour"] = [hour(date, h) for h in range(hours)]
    return out


LOCATION = {"country": "Testland", "region": "North", "lat": 1.25, "lon": 2.5, "localtime": "2024-01-01 9:00",
            "localtime_epoch": 1704099600, "tz_id": "UTC"}


def doc(days=None, location=LOCATION, forecast=True) -> str:
    d = {}
    if location is not ...:
        d["location"] = location
    d["current"] = {"temp_c": 1}
    if forecast:
        d["forecast"] = {"forecastday": days if days is not None else []}
    return json.dumps(d)


# (name, document text, FLAT rows, rows with country, region, local time and hour time)
SHAPES = [
    ("one day of 24 hours", doc([day("2024-01-02", 24)]), 24, 24),
    ("two days of 24 hours", doc([day("2024-01-02", 24), day("2024-01-03", 24)]), 96, 96),
    ("two days, one without hours", doc([day("2024-01-02", 2), day("2024-01-03", None)]), 4, 4),
    ("one day without astro", doc([day("2024-01-02", 2, astro=False)]), 2, 2),
    ("one day, empty hour array", doc([day("2024-01-02", 0)]), 1, 0),
    ("empty forecastday", doc([]), 1, 0),
    ("no forecast", doc(forecast=False), 1, 0),
    ("location is JSON null", doc([day("2024-01-02", 2)], location=None), 2, 0),
    ("no location", doc([day("2024-01-02", 2)], location=...), 0, 0),
    ("an API error body", json.dumps({"error": {"code": 1006, "message": "No matching location found."}}), 0, 0),
    ("a top-level array", json.dumps([json.loads(doc([day("2024-01-02", 2)]))]), 0, 0),
]
