"""Stage tables (such as silver): whole-table replacement at a location."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from userlake.storage import move_into_place


def _norm(path: str) -> str:
    p = path.rstrip("/")
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
    return p


def same_path(a: str, b: str) -> bool:
    return _norm(a) == _norm(b)


def reads_from(df: DataFrame, location: str) -> bool:
    """True when the plan of ``df`` reads a file under ``location``."""
    target = _norm(location) + "/"
    return any(_norm(f).startswith(target) or _norm(f) == target[:-1] for f in df.inputFiles())


def stage_path(root: str, stage: str = "silver") -> str:
    return f"{root.rstrip('/')}/{stage}"


def write_stage(
    df: DataFrame, location: str, *, format: str = "parquet", count: bool = True
) -> int | None:
    """Replaces the whole table at ``location`` with ``df``.

    The new table is written beside the old one, which it replaces only when it
    is complete; see :func:`replace_stage`. Refuses, before writing anything, when
    the plan reads files under the target. With ``count=True`` the
    number of rows written is measured during the write itself (an
    observation on the same job, no second pass) and returned.
    """
    if reads_from(df, location):
        raise ValueError(f"refusing to overwrite {location}: the job reads files under it")
    return replace_stage(df, location, format=format, count=count)


def replace_stage(
    df: DataFrame, location: str, *, format: str = "parquet", count: bool = True
) -> int | None:
    """Writes ``df`` to a new folder beside ``location`` and then puts that in its
    place. ``df`` may read the table it replaces. A failed write leaves the old
    table as it was. Afterwards the old files stay in ``<location>.old-<id>``."""
    name = uuid.uuid4().hex[:12]
    new = f"{location.rstrip('/')}.new-{name}"
    out = df
    obs = None
    if count:
        obs = Observation("rows_written")
        out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    out.write.format(format).save(new)
    move_into_place(df.sparkSession, new, location, f"{location.rstrip('/')}.old-{name}")
    return int(obs.get["rows"]) if obs is not None else None


def append_stage(df: DataFrame, location: str, *, format: str = "parquet") -> int:
    """Appends ``df`` to the table at ``location``; returns the rows written."""
    obs = Observation("rows_appended")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(format).mode("append").save(location)
    return int(obs.get["rows"])
