"""A brute-force, single-process model of the queries, for checking results.

It reads the Parquet tables with pyarrow and computes every result with
plain Python loops over rows, following the documented semantics directly.
It is slow and unscalable on purpose: it shares no code with the library.
"""

from __future__ import annotations

import math
from decimal import Decimal
from functools import cached_property

import numpy as np
import pyarrow.parquet as pq

KEYS = ["C", "C#/Db", "D", "D#/Eb", "E", "F", "F#/Gb", "G", "G#/Ab", "A", "A#/Bb", "B"]


def dec(b):
    return b.decode("utf-8", "replace") if isinstance(b, bytes) else b


def clean(b):
    s = dec(b).replace("\x00", "").strip()
    return s or None


def nan_none(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def rnd(x, d):
    return None if x is None else float(np.rint(x * 10**d) / 10**d)


def exact_mean(values):
    values = [v for v in values if v is not None]
    if not values:
        return None
    return float(sum(Decimal(repr(v)) for v in values) / len(values))


def fill(v, name):
    return v if v is not None else {
        "title": "Untitled", "artist_name": "Unknown artist",
        "release": "Unknown release", "artist_location": "Unknown location"}[name]


class Model:
    def __init__(self, root: str):
        self.root = root

    def rows(self, name):
        return pq.read_table(f"{self.root}/{name}.parquet").to_pylist()

    @cached_property
    def meta0(self):
        out = {}
        for r in self.rows("song_metadata"):
            if r["row_index"] == 0:
                out.setdefault(r["source_file"], r)
        return out

    @cached_property
    def analysis0(self):
        return {r["source_file"]: r for r in self.rows("song_analysis") if r["row_index"] == 0}

    @cached_property
    def years0(self):
        return {r["source_file"]: r for r in self.rows("song_years") if r["row_index"] == 0}

    @cached_property
    def scan_songs(self):
        out = []
        for f, m in self.meta0.items():
            a = self.analysis0.get(f)
            if a is None:
                continue
            y = self.years0.get(f)
            year = y["year"] if y else None
            out.append({
                "song_id": clean(m["song_id"]), "title": clean(m["title"]),
                "artist_id": clean(m["artist_id"]), "artist_name": clean(m["artist_name"]),
                "release": clean(m["release"]), "artist_location": clean(m["artist_location"]),
                "song_hotttnesss": nan_none(m["song_hotttnesss"]),
                "year": year if year is not None and year > 0 else None,
                "artist_familiarity": nan_none(m["artist_familiarity"]),
                "artist_hotttnesss": nan_none(m["artist_hotttnesss"]),
                "tempo": nan_none(a["tempo"]), "duration": nan_none(a["duration"]),
                "loudness": nan_none(a["loudness"]), "key": a["key"], "mode": a["mode"],
                "time_signature": a["time_signature"], "source_file": f,
            })
        return out

    @cached_property
    def songs(self):
        best = {}
        for r in sorted(self.scan_songs, key=lambda r: r["source_file"]):
            best.setdefault(r["song_id"], r)
        return list(best.values())

    def overview(self):
        s = self.songs
        years = [r["year"] for r in s if r["year"] is not None]
        return {
            "song_count": len(s),
            "artist_count": len({r["artist_id"] for r in s if r["artist_id"] is not None}),
            "songs_with_hotness": sum(r["song_hotttnesss"] is not None for r in s),
            "songs_with_year": len(years),
            "songs_with_location": sum(r["artist_location"] is not None for r in s),
            "min_year": min(years) if years else None,
            "max_year": max(years) if years else None,
        }

    def audio_overview_exact(self):
        s = self.songs

        def lower_median(col):
            vals = sorted(r[col] for r in s if r[col] is not None)
            return rnd(vals[math.ceil(len(vals) / 2) - 1], 1) if vals else None

        m1 = sum(r["mode"] == 1 for r in s)
        m0 = sum(r["mode"] == 0 for r in s)
        return {
            "songs_with_tempo": sum((r["tempo"] or 0) > 0 for r in s),
            "songs_with_duration": sum((r["duration"] or 0) > 0 for r in s),
            "songs_with_loudness": sum(r["loudness"] is not None for r in s),
            "median_tempo": lower_median("tempo"),
            "avg_tempo": rnd(exact_mean([r["tempo"] for r in s if (r["tempo"] or 0) > 0]), 1),
            "median_duration": lower_median("duration"),
            "avg_duration": rnd(exact_mean([r["duration"] for r in s if (r["duration"] or 0) > 0]), 1),
            "avg_loudness": rnd(exact_mean([r["loudness"] for r in s]), 1),
            "major_share": rnd(m1 / (m0 + m1), 3) if m0 + m1 else None,
        }

    def top_artists(self, k=20):
        groups = {}
        for r in self.songs:
            if r["song_hotttnesss"] is None:
                continue
            groups.setdefault(fill(r["artist_name"], "artist_name"), []).append(r)
        ranked = sorted(
            groups.items(),
            key=lambda kv: (-max(x["song_hotttnesss"] for x in kv[1]), -len(kv[1]), kv[0]),
        )[:k]
        return [
            (name, rnd(max(x["song_hotttnesss"] for x in rows), 3), len(rows),
             ", ".join(sorted({fill(x["title"], "title") for x in rows})[:5]))
            for name, rows in ranked
        ]

    def yearly_peak(self):
        peaks = {}
        for r in self.songs:
            if r["year"] is not None and r["song_hotttnesss"] is not None:
                peaks[r["year"]] = max(peaks.get(r["year"], -1), r["song_hotttnesss"])
        return [(y, rnd(p, 3)) for y, p in sorted(peaks.items())]

    def popular_by_year(self, t=0.5):
        counts = {}
        for r in self.songs:
            if r["year"] is not None and r["song_hotttnesss"] is not None and r["song_hotttnesss"] >= t:
                counts[r["year"]] = counts.get(r["year"], 0) + 1
        return sorted(counts.items())

    def distribution(self, col):
        counts = {}
        for r in self.songs:
            if r[col] is not None:
                counts[r[col]] = counts.get(r[col], 0) + 1
        return counts

    def bands(self, col, width):
        groups = {}
        for r in self.songs:
            if r[col] is not None and r[col] > 0:
                groups.setdefault(int(math.floor(r[col] / width) * width), []).append(r["song_hotttnesss"])
        return [(b, len(v), rnd(exact_mean(v), 3)) for b, v in sorted(groups.items())]

    def top_songs(self, k=20):
        rows = [r for r in self.songs if r["song_hotttnesss"] is not None]
        rows.sort(key=lambda r: (-r["song_hotttnesss"], r["artist_name"] is not None,
                                 r["artist_name"] or "", r["source_file"]))
        return [(fill(r["title"], "title"), fill(r["artist_name"], "artist_name"),
                 fill(r["release"], "release"), r["year"], rnd(r["song_hotttnesss"], 3))
                for r in rows[:k]]

    def top_fast_tracks(self, k=20):
        rows = [r for r in self.songs if r["tempo"] is not None and r["tempo"] > 0]
        rows.sort(key=lambda r: (-r["tempo"], r["artist_name"] is not None,
                                 r["artist_name"] or "", r["source_file"]))
        return [(fill(r["title"], "title"), fill(r["artist_name"], "artist_name"),
                 fill(r["release"], "release"), rnd(r["tempo"], 1), rnd(r["duration"], 1),
                 rnd(r["song_hotttnesss"], 3)) for r in rows[:k]]

    def catalog(self):
        out = []
        for r in self.songs:
            key = r["key"]
            mode = r["mode"]
            dur = rnd(r["duration"], 1)
            out.append({
                "song_id": r["song_id"], "title": fill(r["title"], "title"),
                "artist_name": fill(r["artist_name"], "artist_name"),
                "release": fill(r["release"], "release"),
                "artist_location": fill(r["artist_location"], "artist_location"),
                "song_hotttnesss": rnd(r["song_hotttnesss"], 3), "year": r["year"],
                "artist_familiarity": r["artist_familiarity"],
                "artist_hotttnesss": r["artist_hotttnesss"],
                "tempo": rnd(r["tempo"], 1), "duration": dur, "loudness": rnd(r["loudness"], 1),
                "key": key, "mode": mode, "time_signature": r["time_signature"],
                "duration_minutes": rnd(dur / 60, 2) if dur is not None else None,
                "key_label": KEYS[key] if key is not None and 0 <= key <= 11 else "Unknown",
                "mode_label": {0: "Minor", 1: "Major"}.get(mode, "Unknown"),
                "_raw": r["song_hotttnesss"], "_file": r["source_file"],
            })
        return out

    def sorted_catalog(self):
        return sorted(self.catalog(), key=lambda c: (
            c["_raw"] is None, -(c["_raw"] or 0), c["year"] is None, c["year"] or 0, c["_file"]))

    def explore(self, lo=None, hi=None, floor=0.0, term="", regex=True):
        import re

        cat = self.catalog()
        years = [c["year"] for c in cat if c["year"] is not None]
        lo = lo if lo is not None else (min(years) if years else None)
        hi = hi if hi is not None else (max(years) if years else None)
        term = term.strip()
        out = []
        for c in cat:
            if years and not (c["year"] is not None and lo <= c["year"] <= hi):
                continue
            if floor > 0 and (c["song_hotttnesss"] is None or c["song_hotttnesss"] < floor):
                continue
            if term:
                if regex:
                    p = re.compile(term, re.IGNORECASE)
                    if not (p.search(c["artist_name"]) or p.search(c["title"])):
                        continue
                elif term.lower() not in c["artist_name"].lower() and term.lower() not in c["title"].lower():
                    continue
            out.append(c)
        return out

    def explore_artists(self, explored, k=20):
        groups = {}
        for c in explored:
            if c["song_hotttnesss"] is not None:
                groups.setdefault(c["artist_name"], []).append(c)
        ranked = sorted(groups.items(), key=lambda kv: (
            -max(x["song_hotttnesss"] for x in kv[1]),
            -sum(x["song_id"] is not None for x in kv[1]), kv[0]))[:k]
        return [(a, max(x["song_hotttnesss"] for x in rows), sum(x["song_id"] is not None for x in rows),
                 ", ".join(sorted({x["title"] for x in rows})[:5])) for a, rows in ranked]

    # --- notebook tables -------------------------------------------------
    def metadata_records(self):
        return {f: {k: dec(v) for k, v in m.items()} for f, m in self.meta0.items()}

    def dedup_titles(self):
        best = {}
        for f in sorted(self.meta0):
            m = {k: dec(v) for k, v in self.meta0[f].items()}
            best.setdefault(m["title"], m)
        return best

    def artist_ranking(self):
        groups = {}
        for m in self.dedup_titles().values():
            s = nan_none(m["song_hotttnesss"])
            if s is None:
                continue
            groups.setdefault(m["artist_name"], []).append((s, m["title"]))
        out = []
        for a, items in groups.items():
            items.sort(key=lambda x: (-x[0], x[1]))
            out.append((a, max(x[0] for x in items), [t for _, t in items]))
        out.sort(key=lambda x: (-x[1], x[0]))
        return out

    def all_rows(self):
        years = {(r["source_file"], r["row_index"]): r["year"] for r in self.rows("song_years")}
        out = {}
        for r in self.rows("song_metadata"):
            k = (r["source_file"], r["row_index"])
            out.setdefault(k, (r["source_file"], r["row_index"], dec(r["song_id"]), dec(r["title"]),
                               r["song_hotttnesss"], dec(r["genre"]), years.get(k)))
        return list(out.values())

    def dated(self):
        return [(f, i, sid, t, s, y, g) for f, i, sid, t, s, g, y in self.all_rows()
                if not math.isnan(s) and y is not None and y != 0]

    def track_rows(self):
        out = []
        for f, m in self.meta0.items():
            a = self.analysis0.get(f)
            if a is None:
                continue
            y = self.years0.get(f)
            out.append((f, dec(m["song_id"]), dec(a["track_id"]), dec(m["title"]), a["duration"],
                        y["year"] if y else None, m["song_hotttnesss"]))
        return out

    def join_track_rhythm_count(self):
        rhythm = {r["source_file"] for r in self.rows("song_rhythm") if r["row_index"] == 0}
        tracks, rh = {}, {}
        for f, sid, *_ in self.track_rows():
            k = clean(sid.encode("utf-8"))
            if k is None:
                continue
            tracks[k] = tracks.get(k, 0) + 1
            if f in rhythm:
                rh[k] = rh.get(k, 0) + 1
        return sum(tracks[k] * rh.get(k, 0) for k in tracks)

    def wide_count(self):
        rhythm = {r["source_file"] for r in self.rows("song_rhythm") if r["row_index"] == 0}
        a, t, r = {}, {}, {}
        for f, m in self.meta0.items():
            k = clean(m["song_id"])
            if k is None:
                continue
            a[k] = a.get(k, 0) + 1
            if f in self.analysis0:
                t[k] = t.get(k, 0) + 1
                if f in rhythm:
                    r[k] = r.get(k, 0) + 1
        return sum(a[k] * t.get(k, 0) * r.get(k, 0) for k in a)

    def unreadable(self):
        meta = {r["source_file"] for r in self.rows("song_metadata") if r["row_index"] == 0}
        out = {}
        for r in self.rows("track_files"):
            p = r["path"]
            name = p.rsplit("/", 1)[-1]
            if not name.endswith(".h5") or name.startswith((".", "_")):
                out[p] = "not_track_file"
            elif p not in meta:
                out[p] = "no_metadata"
            elif p not in self.analysis0:
                out[p] = "no_analysis"
        return out

    def duplicates(self):
        groups = {}
        for r in self.scan_songs:
            if r["song_id"] is not None:
                groups.setdefault(r["song_id"], []).append(r["source_file"])
        return {k: (len(v), min(v), sorted(v)) for k, v in groups.items() if len(v) >= 2}

    def manifest(self):
        out = {}
        for r in self.rows("track_files"):
            name = r["path"].rsplit("/", 1)[-1]
            if name.endswith(".h5") and not name.startswith((".", "_")):
                out[r["path"]] = r["length"]
        return out

    def indicators(self):
        rows = self.rows("indicators_raw")
        out = []
        for r in rows:
            if r["description"] == "Units":
                continue
            vals = (r["description"], r["population_gb_ni"], r["unemployment_rate"])
            if any(v is None for v in vals):
                continue
            out.append(vals)
        return out

    @cached_property
    def rhythm0(self):
        return {r["source_file"]: r for r in self.rows("song_rhythm") if r["row_index"] == 0}

    def scan_rhythm(self):
        out = []
        for f, m in self.meta0.items():
            a, r = self.analysis0.get(f), self.rhythm0.get(f)
            if a is None or r is None:
                continue
            out.append((f, dec(m["song_id"]), a["tempo"], a["time_signature"], a["mode"], a["key"],
                        r["bars_start"], r["beats_start"], r["tatums_start"]))
        return out

    def join_track_rhythm(self):
        tracks, rhythms = {}, {}
        for f, m in self.meta0.items():
            a = self.analysis0.get(f)
            k = clean(m["song_id"])
            if a is None or k is None:
                continue
            y = self.years0.get(f)
            tracks.setdefault(k, []).append((dec(a["track_id"]), dec(m["title"]), a["duration"],
                                             y["year"] if y else None, m["song_hotttnesss"]))
            r = self.rhythm0.get(f)
            if r is not None:
                rhythms.setdefault(k, []).append((a["tempo"], r["bars_start"], r["beats_start"], a["time_signature"],
                                                  r["tatums_start"], a["mode"], a["key"]))
        return [(k, *t, *r) for k in tracks for t in tracks[k] for r in rhythms.get(k, [])]

    def artist_name_variants(self):
        counts = {}
        for f, m in self.meta0.items():
            aid, name = clean(m["artist_id"]), clean(m["artist_name"])
            if aid is None or name is None:
                continue
            counts.setdefault(aid, {}).setdefault(name, 0)
            counts[aid][name] += 1
        out = {}
        for aid, names in counts.items():
            if len(names) >= 2:
                usual = sorted(names.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
                out[aid] = (len(names), sum(names.values()), sorted(names), usual)
        return out
