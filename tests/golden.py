"""Nine made-up observation messages in two arrival waves.

They pin both validity floors, null and empty handling, and what each
micro-batch of the update- and complete-mode summaries emits.
"""

from __future__ import annotations

import json

FIELDS = ("date", "year", "state", "station_code", "stp", "smax", "smin", "hmdy", "tmax", "tmin")

# wave, values in FIELDS order (None is a JSON null); the last message is
# not JSON at all.
ROWS = [
    (0, ("2000-05-07", "2000", "SP", "A701", "920", "921", "919", "80", "25", "15")),
    (0, ("2000-05-08", "2000", "SP", "A702", "1000", "1001", "999", "60", "30", "9")),
    (0, ("2008-01-01", "2008", "MG", "A501", "900", "901", "899", "50", "5", "-0.5")),
    (1, ("2000-07-01", "2000", "SP", "A701", "930", "931", "929", "40", "3", "-1")),
    (1, ("2008-01-02", "2008", "MG", "A502", "-9999", "950", "850", "90", "40", "20")),
    (1, ("2013-01-01", "2013", "RJ", "A601", "1000", "1001", "999", "", "35", "25")),
    (1, (None, "2021", "ES", "A612", "1010", "1011", "1009", "75", "32", "22")),
    (1, ("", "2008", "MG", "A501", "910", "911", "-1000", "40", "20", "10")),
]
BAD = (1, b"oops")

RECORDS_PER_YEAR = {"2000": 3, "2008": 3, "2013": 1, "2021": 0, None: 0}

# (state, year) -> Avg_atm_p, Max_air_p, Min_air_p, Avg_Humidity, Max_temp, Min_temp, No_Station
SUMMARY = {
    -1.0: {
        ("SP", "2000"): (960.0, 1001.0, 919.0, 70.0, 30.0, 9.0, 2),
        ("MG", "2008"): (900.0, 901.0, 899.0, 50.0, 5.0, -0.5, 1),
        ("ES", "2021"): (1010.0, 1011.0, 1009.0, 75.0, 32.0, 22.0, 1),
    },
    -1000.0: {
        ("SP", "2000"): (950.0, 1001.0, 919.0, 60.0, 30.0, -1.0, 2),
        ("MG", "2008"): (900.0, 901.0, 899.0, 50.0, 5.0, -0.5, 1),
        ("ES", "2021"): (1010.0, 1011.0, 1009.0, 75.0, 32.0, 22.0, 1),
    },
}

UPDATE_EMITS = {0: {"MG", "SP"}, 1: {"ES"}}
COMPLETE_EMITS = {0: {"MG", "SP"}, 1: {"ES", "MG", "SP"}}


def envelopes(wave: int | None = None):
    """Message rows (key, value, topic, partition, offset, timestamp, timestampType)."""
    import datetime as dt

    out = []
    items = [(w, json.dumps(dict(zip(FIELDS, v))).encode()) for w, v in ROWS] + [BAD]
    for i, (w, payload) in enumerate(items):
        if wave is None or w == wave:
            out.append((None, payload, "weather_obs", 0, i, dt.datetime(2026, 11, 2), 0))
    return out
