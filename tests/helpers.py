"""Small builders for hand-made test rows."""

from datetime import datetime, timedelta, timezone

from marketlake.sources.tables import SCHEMAS

T0 = datetime(2025, 3, 3, tzinfo=timezone.utc)


def at(hours: float = 0, minutes: float = 0, seconds: float = 0) -> datetime:
    return T0 + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def frame(spark, name, rows):
    """A DataFrame of one landed table's schema from tuples in its column order."""
    return spark.createDataFrame(rows, SCHEMAS[name])


def assert_same_rows(got, want, keys, rtol=1e-9):
    """Same keys on both sides and, per key, equal values (doubles within `rtol`)."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    assert got.count() == want.count()
    j = got.alias("g").join(want.alias("w"), list(keys), "full_outer")
    assert j.count() == want.count()
    bad = None
    for field in want.schema.fields:
        if field.name in keys:
            continue
        g, w = F.col(f"g.{field.name}"), F.col(f"w.{field.name}")
        if isinstance(field.dataType, T.DoubleType):
            differs = ~((g.isNull() & w.isNull()) | (F.abs(g - w) <= F.lit(rtol) * F.greatest(F.abs(w), F.lit(1e-12))))
        else:
            differs = ~g.eqNullSafe(w)
        bad = differs if bad is None else bad | differs
    if bad is not None:
        assert j.where(F.coalesce(bad, F.lit(True))).count() == 0
