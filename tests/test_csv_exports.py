"""CSV exports with odd text and shuffled columns load as they were written."""

from __future__ import annotations

import csv
import datetime as dt
import unicodedata

import pytest

from ridescope.sources.csv_exports import load_exports
from ridescope.sources.tables import SCHEMAS

# Made-up texts that a careless reader would change.
ODD = [" two spaces  ", 'say "hi", twice', "a\nb", "a\r\nb\n", ",", '"', '""', "Quíntara", unicodedata.normalize("NFD", "Quíntara"), "NULL", "NaN", "\\", "\\\"", "#", "\t", "['A', 'B']", "x" * 5000]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_odd_text_and_shuffled_columns(spark, tmp_path, ending):
    """Where lines end in CR LF, Spark's reader makes those inside quotes a plain LF."""
    promotions = [{"promo_id": f"P{i}", "promo_name": text, "promo_value": i / 3, "start_date": "2025-02-28", "end_date": None if i % 2 else "2025-02-30",
                   "ab_test_groups": text + text, "target_segment": None} for i, text in enumerate(ODD)]
    promotions.append(dict(promotions[1]))
    sessions = [{"session_id": 1, "rider_id": 2 ** 60 + 1, "session_time": "2025-01-01T01:00:00+03:00", "time_on_app": 1e-7, "converted": 1, "loaded_at": "2025-01-01 00:00:00.000001"},
                {"session_id": 2, "rider_id": "no number", "session_time": "soon", "pages_visited": -3, "loaded_at": None}]
    given = {"promotions": promotions, "sessions": sessions}
    for name, rows in given.items():
        names = sorted(SCHEMAS[name].names, key=lambda c: c[::-1])
        (tmp_path / f"{name}.csv").mkdir()
        for part in (0, 1):
            with open(tmp_path / f"{name}.csv" / f"part-{part}.csv", "w", newline="", encoding="utf-8") as file:
                writer = csv.DictWriter(file, [*names, "a column more"], lineterminator=ending)
                writer.writeheader()
                writer.writerows(rows[part::2])
    out = str(tmp_path / "typed")
    for _ in range(2):
        audit = {(r.table_name, r.column_name): r for r in load_exports(spark, str(tmp_path), out, tuple(given)).collect()}
    assert len(audit) == len(SCHEMAS["promotions"]) + len(SCHEMAS["sessions"])
    if ending == "\r\n":
        for row in promotions:
            row["promo_name"], row["ab_test_groups"] = (row[c].replace(ending, "\n") for c in ("promo_name", "ab_test_groups"))
    loaded = spark.read.parquet(f"{out}/promotions").collect()
    assert sorted((r.promo_id, r.promo_name, r.promo_value, r.ab_test_groups) for r in loaded) == sorted((r["promo_id"], r["promo_name"], r["promo_value"], r["ab_test_groups"]) for r in promotions)
    assert {(r.start_date, r.end_date, r.target_segment) for r in loaded} == {(dt.datetime(2025, 2, 28), None, None)}
    first, second = sorted(spark.read.parquet(f"{out}/sessions").collect())
    assert (first.rider_id, first.session_time, first.time_on_app, first.loaded_at) == (2 ** 60 + 1, dt.datetime(2024, 12, 31, 22), 1e-7, dt.datetime(2025, 1, 1, 0, 0, 0, 1))
    assert (second.rider_id, second.session_time, second.pages_visited, second.loaded_at) == (None, None, -3, None)
    name = audit["promotions", "promo_name"]
    assert tuple(name)[2:] == ("string", len(ODD) + 1, len(ODD) + 1, len(ODD), sum(len(r["promo_name"]) for r in promotions))
    assert tuple(audit["promotions", "target_segment"])[2:] == ("string", len(ODD) + 1, 0, 0, 0)
    assert tuple(audit["sessions", "session_time"])[2:] == ("timestamp", 2, 1, 1, None)
