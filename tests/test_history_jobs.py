"""Repairs, views, refreshes, versions and audits of a warehouse, against folds in plain Python."""

import datetime as dt
import random

import pytest

from reelhouse.operators.versions import dimension_versions
from reelhouse.schemas import  SNAPSHOT_ENTRIES, SNAPSHOT_FILES

DAY = dt.datetime(2026, 12, 1, 14)


def archive(seed, channels=3, days=7):
    """A made-up archive whose files land late, twice or broken, and whose videos come and go."""
    rng = random.Random(seed)
    files, entries = [], []
    for c in range(channels):
        for d in range(days):
            time = DAY + dt.timedelta(days=d, minutes=c)
            for copy in range(rng.choice([1, 1, 1, 2])):
                name = f"c{c}_d{d}_{copy}.json"
                landed = time + dt.timedelta(days=rng.choice([0, 0, 0, 1, 3]), hours=copy)
                broken = rng.random() < 0.1
                files.append((name, landed, f"h{c}{d // 4}", f"UC{c}", None if broken else time.isoformat(), 3))
                for v in range(5):
                    if rng.random() < 0.75:
                        views = None if rng.random() < 0.1 else str(100 * d + v)
                        entry = (name, 2 * v + 1, f"c{c}v{v}", f"title {rng.randint(0, 1)}", "2026-11-01T00:00:00Z", "PT1M", "1:00", views, "1", None)
                        entries += [entry] * rng.choice([1, 1, 2])  # landing retries repeat rows
                        if rng.random() < 0.2:
                            entries.append((name, 2 * v, f"c{c}v{v}", None, None, "bad", None, "12K", "-", None))  # a stale copy
    return files, entries


def snapshots(entries):
    found = {}
    for e in sorted(entries, key=lambda e: e[1]):
        if e[2] is not None:
            found.setdefault(e[0], {})[e[2]] = e
    return found


def history_of(files, found):
    """``(channel, video, time): views`` that a list of files leaves: the last unbroken run of each video."""
    rows = {}
    for channel in {f[3] for f in files}:
        own = sorted((f for f in files if f[3] == channel), key=lambda f: f[4])
        for video in found.get(own[-1][0], {}):
            for f in reversed(own):
                if video not in found.get(f[0], {}):
                    break
                rows[channel, video, dt.datetime.fromisoformat(f[4])] = int(found[f[0]][video][7] or 0)
    return rows


def frames(spark, files, entries):
    return spark.createDataFrame(files, SNAPSHOT_FILES), spark.createDataFrame(entries, SNAPSHOT_ENTRIES)


def loaded_or_seen(files, f):
    """The channel's usable files that arrived before."""
    return [g for g in files if g[3] == f[3] and g[4] is not None and (g[1], g[0]) < (f[1], f[0])]


def test_a_listed_video_has_one_version_at_any_file(spark):
    files, entries = archive(5)
    found, applied = snapshots(entries), {}
    for f in sorted(files):
        if f[4] is not None:
            applied[f[3], dt.datetime.fromisoformat(f[4])] = f
    versions = dimension_versions(*frames(spark, files, entries)).collect()
    assert len({(r.channel_id, r.video_id, r.version_no) for r in versions}) == len(versions)
    for (channel, time), f in applied.items():
        valid = [r for r in versions if r.channel_id == channel and r.valid_from <= time and (r.valid_to is None or time < r.valid_to)]
        assert sorted((r.video_id, r.title, r.duration, r.channel_handle) for r in valid) == sorted(
            (v, e[3], e[5], f[2]) for v, e in found.get(f[0], {}).items())
    for r in versions:  # versions are as long as they can be
        follows = [s for s in versions if (s.channel_id, s.video_id, s.valid_from) == (r.channel_id, r.video_id, r.valid_to)]
        assert all((s.title, s.duration, s.channel_handle) != (r.title, r.duration, r.channel_handle) and s.version_no == r.version_no + 1 for s in follows)
