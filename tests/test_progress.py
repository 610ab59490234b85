"""Landing progress after late, repeated and restarted landings of files made up here."""

from __future__ import annotations

import datetime as dt

from comptoir.streaming.progress import run_landing_progress_stream
from comptoir.streaming.purchases import LANDED_PURCHASE_SCHEMA


def test_progress_after_repeats_and_a_restart(spark, tmp_path):
    days = [dt.datetime(2026, 1, d) for d in range(1, 7)]

    def land(n: int, *files: tuple[str, dt.datetime, range]) -> None:
        rows = [("1", None, None, None, None, name, line, day) for name, day, lines in files for line in lines]
        spark.createDataFrame(rows, LANDED_PURCHASE_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/landing/{n}")

    listing = spark.createDataFrame(
        [("sources", "achats", name, n) for name, n in (("long", 40_001), ("cut", 5), ("never", 9), ("late", 4))]
        + [("bronze", "achats", "long", 40_001), ("sources", "clients", "people", 3)],
        "bucket string, table_name string, object_name string, n_lines long")

    def progress(checkpoint="checkpoint"):
        got = run_landing_progress_stream(spark, f"{tmp_path}/landing", listing, f"{tmp_path}/out", f"{tmp_path}/{checkpoint}", 1)
        return {r.object_name: tuple(r)[1:] for r in got.collect()}

    land(1, ("long", days[0], range(2, 35_000)), ("cut", days[1], range(2, 4)), ("late", days[4], range(2, 5)))
    assert progress() == {"long": (40_000, 34_998, 1, None), "cut": (4, 2, 1, None), "never": (8, 0, 0, None), "late": (3, 3, 1, days[4])}
    # A whole copy after a repeat of the short one, and a landing that is read late but was earlier.
    land(2, ("long", days[2], range(30_000, 40_002)), ("cut", days[2], range(2, 4)), ("cut", days[3], range(2, 6)))
    land(3, ("long", days[2], range(30_000, 40_002)), ("late", days[3], range(2, 5)))
    expected = {"long": (40_000, 40_000, 2, days[2]), "cut": (4, 4, 3, days[3]), "never": (8, 0, 0, None), "late": (3, 3, 2, days[3])}
    assert progress() == expected
    # Without its checkpoint the stream reads everything again.
    assert progress("lost") == expected
