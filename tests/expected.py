"""Expected query results computed in plain Python from the raw line tables.

Everything here works row by row over pandas frames with the rules of
``rules.py``; nothing is shared with the Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pandas as pd
import pyarrow.parquet as pq

import rules


def load(folder, name: str) -> pd.DataFrame:
    return pq.read_table(f"{folder}/{name}.parquet").to_pandas()


class Journeys:
    """Typed view of one folder's journey lines, computed once."""

    def __init__(self, folder):
        self.lines = load(folder, "journey_lines")
        self.rows = []
        for r in self.lines.itertuples(index=False):
            dropped = rules.is_dropped(r.value)
            typed = None if dropped else rules.type_journey(r.value)
            self.rows.append((r, dropped, typed))

    @property
    def kept(self):
        return [(r, t) for r, d, t in self.rows if not d]

    @property
    def valid(self):
        return [(r, t) for r, d, t in self.rows if not d and t is not None]


class Stations:
    def __init__(self, folder):
        self.lines = load(folder, "station_lines")
        self.typed = [(r, *rules.type_station(r.value)) for r in self.lines.itertuples(index=False)]
        ok_ids = Counter(t["station_id"] for _, t, p in self.typed if p is None)
        self.problems = []
        for r, t, p in self.typed:
            if p is None and ok_ids[t["station_id"]] > 1:
                p = "repeated_id"
            if p is not None:
                self.problems.append((r.line_id, r.value, p))
        self.lookup = {t["station_id"]: t for _, t, p in self.typed if p is None}

    @property
    def ok(self) -> bool:
        return not self.problems


def start_counts(j: Journeys) -> Counter:
    return Counter(t["start_station_id"] for _, t in j.valid)


def expected(name: str, j: Journeys, s: Stations, manifest: pd.DataFrame) -> list[tuple] | type:
    """Expected rows of a query as tuples in its column order, or an exception type."""
    valid = j.valid
    if name == "journey_copy":
        return [(r.value,) for r, _, _ in j.rows]
    if name == "journey_fields":
        return [(r.line_id, rules.split_line(r.value)) for r, _ in j.kept]
    if name == "journey_typing":
        out = []
        for r, t in j.kept:
            if t is None:
                out.append((r.line_id,) + (None,) * 9 + (False,))
            else:
                out.append((r.line_id,) + tuple(t.values()) + (True,))
        return out
    if name == "journey_projection":
        out = []
        for _, t in valid:
            line = ",".join(
                [
                    t["rental_id"],
                    str(t["bike_id"]),
                    str(t["start_station_id"]),
                    rules.timestamp_text(t["start_ts"]),
                    rules.timestamp_text(t["end_ts"]),
                    str(t["end_station_id"]),
                    str(t["duration"]),
                ]
            )
            out.append(
                (t["rental_id"], t["bike_id"], t["start_station_id"], t["start_ts"], t["end_ts"],
                 t["end_station_id"], t["duration"], line)
            )
        return out
    if name in ("start_station_counts", "audited_start_station_counts"):
        return [(k, v, f"{k},{v}") for k, v in start_counts(j).items()]
    if name == "end_station_counts":
        c = Counter(t["end_station_id"] for _, t in valid)
        return [(k, v, f"{k},{v}") for k, v in c.items()]
    if name == "journey_rejects":
        return [(r.line_id, r.value) for r, t in j.kept if t is None]
    if name == "ingest_counters":
        total = len(j.kept)
        bad = sum(1 for _, t in j.kept if t is None)
        return [(total, total, bad, total - bad)]
    if name == "reject_reasons":
        c = Counter(rules.reject_reason(r.value) for r, t in j.kept if t is None)
        n = sum(c.values())
        return [(k, v, v / n) for k, v in c.items()]
    if name == "route_counts":
        c = Counter((t["start_station_id"], t["end_station_id"]) for _, t in valid)
        return [(a, b, v) for (a, b), v in c.items()]
    if name == "daily_start_station_counts":
        c = Counter((t["start_station_id"], t["start_ts"].date()) for _, t in valid)
        return [(a, b, v) for (a, b), v in c.items()]
    if name == "hourly_departure_profile":
        c = Counter((t["start_station_id"], t["start_ts"].hour) for _, t in valid)
        return [(a, b, v) for (a, b), v in c.items()]
    if name == "bike_journey_counts":
        return list(Counter(t["bike_id"] for _, t in valid).items())
    if name == "round_trips":
        c = Counter(t["start_station_id"] for _, t in valid if t["start_station_id"] == t["end_station_id"])
        return list(c.items())
    if name == "distinct_bikes_per_station":
        bikes = defaultdict(set)
        for _, t in valid:
            bikes[t["start_station_id"]].add(t["bike_id"])
        return [(k, len(v)) for k, v in bikes.items()]
    if name == "busiest_routes":
        c = Counter((t["start_station_id"], t["end_station_id"]) for _, t in valid)
        top = sorted(c.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:20]
        return [(i + 1, a, b, v) for i, ((a, b), v) in enumerate(top)]
    if name == "repeated_rentals":
        groups = defaultdict(list)
        for r, t in valid:
            groups[t["rental_id"]].append(r)
        return [
            (k, len(v), len({x.value for x in v}), min(x.line_id for x in v))
            for k, v in groups.items()
            if len(v) >= 2
        ]
    if name == "suspect_journeys":
        out = []
        for r, t in valid:
            if t["duration"] < 0 or t["end_ts"] < t["start_ts"]:
                minutes = int((t["end_ts"] - t["start_ts"]) / dt.timedelta(minutes=1))
                out.append((r.line_id, t["rental_id"], t["start_ts"], t["end_ts"], t["duration"], minutes))
        return out
    if name == "arrival_lateness":
        c = Counter(math.floor((r.received_at.to_pydatetime() - t["end_ts"]) / dt.timedelta(days=1)) for r, t in valid)
        total = sum(c.values())
        out, running = [], 0
        for k in sorted(c):
            running += c[k]
            out.append((k, c[k], running / total))
        return out
    if name == "file_quality_counts":
        per = defaultdict(lambda: [0, 0, 0, 0])
        for r, d, t in j.rows:
            p = per[r.file_name]
            p[0] += 1
            p[1 if d else (3 if t is not None else 2)] += 1
        depots = dict(zip(manifest.file_name, manifest.depot))
        out = []
        for f in set(depots) | set(per):
            lines, dropped, rejected, ok = per.get(f, [0, 0, 0, 0])
            share = rejected / (rejected + ok) if rejected + ok else None
            out.append((f, depots.get(f), lines, dropped, rejected, ok, share))
        return out
    if name == "duration_mismatches":
        out = []
        for r, t in valid:
            minutes = int((t["end_ts"] - t["start_ts"]) / dt.timedelta(minutes=1))
            gap = t["duration"] - minutes * 60
            if abs(gap) >= 60:
                out.append((r.line_id, t["rental_id"], t["start_ts"], t["end_ts"], t["duration"], minutes, gap))
        return out
    if name == "late_reported_journeys":
        per = defaultdict(list)
        for r, t in valid:
            per[r.file_name].append(t["start_ts"].date())
        out = []
        for m in manifest.itertuples(index=False):
            days = per.get(m.file_name, [])
            late = sum(1 for d in days if d < m.period_start)
            share = late / len(days) if days else None
            out.append((m.file_name, m.depot, m.period_start, len(days), late, share, min(days) if days else None))
        return out
    if name == "route_imbalance":
        c = Counter((t["start_station_id"], t["end_station_id"]) for _, t in valid)
        pairs = {(min(a, b), max(a, b)) for a, b in c if a != b}
        return [(a, b, c[(a, b)], c[(b, a)], c[(a, b)] - c[(b, a)]) for a, b in pairs]
    if name == "hourly_station_balance":
        dep, arr = Counter(), Counter()
        for _, t in valid:
            dep[(t["start_station_id"], t["start_ts"].date(), t["start_ts"].hour)] += 1
            arr[(t["end_station_id"], t["end_ts"].date(), t["end_ts"].hour)] += 1
        out, running = [], Counter()
        for key in sorted(set(dep) | set(arr)):
            net = arr[key] - dep[key]
            running[key[:2]] += net
            out.append(key + (dep[key], arr[key], net, running[key[:2]]))
        return out
    # Everything below needs the station lookup.
    if name == "station_line_check":
        return s.problems
    if not s.ok:
        return Exception
    if name == "station_lookup":
        return [tuple(t.values()) for t in s.lookup.values()]
    counts = start_counts(j)
    if name == "station_report":
        out = []
        for k, v in counts.items():
            if k in s.lookup:
                st = s.lookup[k]
                line = ",".join([str(k), st["station_name"], rules.java_double(st["lat"]),
                                 rules.java_double(st["lon"]), rules.java_double(float(v))])
                out.append((k, st["station_name"], st["lat"], st["lon"], v, line))
        return out
    if name == "busiest_start_stations":
        known = sorted(((k, v) for k, v in counts.items() if k in s.lookup), key=lambda kv: (-kv[1], kv[0]))[:10]
        return [(i + 1, k, s.lookup[k]["station_name"], v) for i, (k, v) in enumerate(known)]
    if name == "station_flow_report":
        dep = counts
        arr = Counter(t["end_station_id"] for _, t in valid)
        out = []
        for k in set(dep) | set(arr):
            if k in s.lookup:
                st = s.lookup[k]
                out.append((k, st["station_name"], st["lat"], st["lon"], dep[k], arr[k], arr[k] - dep[k]))
        return out
    if name == "unmatched_start_stations":
        names = defaultdict(set)
        for _, t in valid:
            names[t["start_station_id"]].add(t["start_station_name"])
        return [(k, v, sorted(names[k])) for k, v in counts.items() if k not in s.lookup]
    if name == "stations_without_departures":
        return [tuple(t.values()) for k, t in s.lookup.items() if k not in counts]
    if name == "ingest_reconciliation":
        dropped = sum(1 for _, d, _ in j.rows if d)
        rejected = sum(1 for _, t in j.kept if t is None)
        ok = len(valid)
        reported = sum(v for k, v in counts.items() if k in s.lookup)
        return [(len(j.rows), dropped, rejected, ok, reported, ok - reported)]
    raise KeyError(name)
