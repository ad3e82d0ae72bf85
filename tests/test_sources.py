"""Readers round-trip rows the test writes itself."""

import datetime as dt
import io
import tempfile
import zipfile
from pathlib import Path

from vantage.sources.files import read_csv_table, read_zipped_csv
from vantage.sources.tables import SCHEMAS

# Made-up shop events, including an empty detail, a comma inside a quoted detail and an unparseable time.
ROWS = [
    ("u1", "2025-12-01 10:00:00", "registration", "0.5"),
    ("u1", "2025-12-02 11:30:00.250000", "purchase", "9.99, gift"),
    ("u2", "2025-12-03 00:00:00", "login", None),
    ("u3", "not a time", "login", None),
]


def _csv_text(rows):
    out = io.StringIO()
    out.write("user_id,event_dt,event_name,details\n")
    for r in rows:
        out.write(",".join("" if v is None else (f'"{v}"' if "," in v else v) for v in r) + "\n")
    return out.getvalue()


def test_zipped_csv_round_trip(spark):
    folder = Path(tempfile.mkdtemp(prefix="zips-"))
    for i, part in enumerate((ROWS[:2], ROWS[2:])):
        with zipfile.ZipFile(folder / f"events_{i}.zip", "w") as z:
            z.writestr(f"events_{i}.csv", _csv_text(part))
            z.writestr("readme.txt", "not a table")
    df = read_zipped_csv(spark, str(folder), SCHEMAS["shop_events"], chunk_rows=1)
    got = sorted(df.collect(), key=lambda r: (r.user_id, str(r.event_dt)))
    assert [r.user_id for r in got] == ["u1", "u1", "u2", "u3"]
    assert got[1].event_dt == dt.datetime(2025, 12, 2, 11, 30, 0, 250000)
    assert got[1].details == "9.99, gift"
    assert got[2].details is None
    assert got[3].event_dt is None
    assert dict(df.dtypes)["event_dt"] == "timestamp_ntz"


def test_csv_round_trip_with_declared_schema(spark, sf001):
    src = spark.read.parquet(f"{sf001}/calls.parquet")
    out = f"{tempfile.mkdtemp(prefix='csv-')}/calls"
    src.write.option("header", "true").csv(out)
    back = read_csv_table(spark, out, SCHEMAS["calls"])
    assert back.schema == src.schema
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
