"""Four days of sample data for one site, with expected metrics calculated by hand."""

LOGS = [
    ("2025-05-11", 1, "Day", "100", "4.0"),
    ("2025-05-11", 1, "Night", "-40", "5.0"),
    ("2025-05-12", 1, "Day", "150", "3.0"),
    ("2025-05-12", 1, "Night", "250", "4.0"),
    ("2025-05-12", 2, "Day", "-10", "6.0"),
    ("2025-05-14", 1, "Day", "220", "5.0"),
]
READINGS = [
    ("2025-05-12 00:00:00", "A", "active", 10.0),
    ("2025-05-12 01:00:00", "A", "idle", 30.0),
    ("2025-05-12 00:00:00", "B", "active", 20.0),
    ("2025-05-12 01:00:00", "B", "Active", None),
    ("2025-05-12 02:00:00", "B", None, 0.0),
    ("2025-05-12 03:00:00", "B", "maintenance", 0.0),
    ("bad", "A", "active", 999.0),
    ("2025-05-12 04:00:00", None, "active", 999.0),
    ("2025-05-13 00:00:00", "A", "active", 7.0),
]
WEATHER = [
    ("2025-05-12", 26.0, 5.0),
    ("2025-05-13", 27.0, None),
    ("2025-05-14", 25.5, 1.5),
]

EXPECTED_DAILY_METRICS = [
    (1, "2025-05-11", 1, 100, 4.5, None, None, 0, 0),
    (1, "2025-05-12", 1, 400, 3.5, 37.5, 0.15, 5, 150),
    (1, "2025-05-12", 2, 0, 6, 37.5, None, 5, 0),
    (1, "2025-05-14", 1, 220, 5, None, None, 1.5, -20),
]
EXPECTED_DETAIL_METRICS = [
    (1, "2025-05-11", 1, 100, 4.5, None, None, None, 0, 0),
    (1, "2025-05-12", 1, 400, 3.5, "A", 50, 0.1, 5, 150),
    (1, "2025-05-12", 1, 400, 3.5, "A", 50, None, 5, 100),
    (1, "2025-05-12", 1, 400, 3.5, "A", 50, 0.05, 5, 0),
    (1, "2025-05-12", 1, 400, 3.5, "A", 50, None, 5, 0),
    (1, "2025-05-12", 1, 400, 3.5, "B", 25, 0.1, 5, 0),
    (1, "2025-05-12", 1, 400, 3.5, "B", 25, None, 5, 0),
    (1, "2025-05-12", 1, 400, 3.5, "B", 25, 0.05, 5, 0),
    (1, "2025-05-12", 1, 400, 3.5, "B", 25, None, 5, 0),
    (1, "2025-05-12", 2, 0, 6, "A", 50, 0.1, 5, -266.666667),
    (1, "2025-05-12", 2, 0, 6, "A", 50, None, 5, -133.333333),
    (1, "2025-05-12", 2, 0, 6, "A", 50, 0.05, 5, 0),
    (1, "2025-05-12", 2, 0, 6, "A", 50, None, 5, 0),
    (1, "2025-05-12", 2, 0, 6, "B", 25, 0.1, 5, 0),
    (1, "2025-05-12", 2, 0, 6, "B", 25, None, 5, 0),
    (1, "2025-05-12", 2, 0, 6, "B", 25, 0.05, 5, 0),
    (1, "2025-05-12", 2, 0, 6, "B", 25, None, 5, 0),
    (1, "2025-05-14", 1, 220, 5, None, None, None, 1.5, 146.666667),
]
