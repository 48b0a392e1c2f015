"""Flight and schedule rows as plain Python reads them, for comparing queries with simple loops."""

import datetime
import math
import os

import pyarrow.parquet as pq

EPOCH = datetime.datetime(1970, 1, 1)
FLIGHT = ("fl_date", "op_carrier_airline_id", "op_carrier_fl_num", "origin_airport_id")
PLANNED = (*FLIGHT, "dest_airport_id")


def table(folder, name):
    rows = pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    for r in rows:
        if r.get("loaded_at") is not None:
            r["loaded_at"] = r["loaded_at"].replace(tzinfo=None)
    return rows


def key(row, columns):
    return tuple(row[c] for c in columns)


def whole(value):
    """A measure without its fraction; None for null and NaN."""
    return None if value is None or math.isnan(value) else int(value)


def rank(*values):
    """Orders values with None lowest and NaN highest."""
    return tuple((0,) if v is None else (2,) if isinstance(v, float) and math.isnan(v) else (1, v) for v in values)


def latest(rows, columns, order):
    """The row that counts for each key without a null."""
    best = {}
    for r in rows:
        k, place = key(r, columns), rank(r["loaded_at"], r["source_file"], *key(r, order))
        if None not in k and (k not in best or place > best[k][0]):
            best[k] = (place, r)
    return {k: r for k, (_, r) in best.items()}


def minutes(date, clock):
    return (date - EPOCH).days * 1440 + clock // 100 * 60 + clock % 100
