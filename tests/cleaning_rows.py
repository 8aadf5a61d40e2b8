"""Sales rows with exact copies, NaN, null ids and a later delivery, shared by tests."""

from tests.edge_rows import ts

NAN = float("nan")
BASE = [
    (1, 1, 1, 10.0, 2.0, ts("2024-01-01"), "2024-01-01"),
    (1, 1, 1, 10.0, 2.0, ts("2024-01-01"), "2024-01-01"),
    (1, 1, 1, 11.0, 2.0, ts("2024-01-01"), "2024-01-01"),
    (2, 2, 2, NAN, 1.0, ts("2024-01-02"), "2024-01-02"),
    (2, 2, 2, NAN, 1.0, ts("2024-01-02"), "2024-01-02"),
    (3, 3, 3, 5.0, None, ts("2024-01-02"), "2024-01-03"),
    (None, 4, 4, 7.0, 1.0, ts("2024-01-04"), "2024-01-04"),
    (None, 4, 4, 7.0, 1.0, ts("2024-01-04"), "2024-01-04"),
    (5, 5, 5, 9.0, 1.0, None, None),
]
DELIVERY = [
    (1, 1, 1, 12.0, 3.0, ts("2024-01-05"), "2024-01-05"),
    (1, 1, 1, 12.0, 3.0, ts("2024-01-05"), "2024-01-05"),
    (5, 5, 5, 9.5, 1.0, ts("2024-01-02"), "2024-01-02"),
    (6, 6, 6, 4.0, 1.0, ts("2024-01-06"), "2024-01-06"),
]
