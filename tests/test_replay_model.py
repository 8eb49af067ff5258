"""The closed-form replay equals a file-by-file fold written in plain Python."""

import datetime as dt

from reelhouse.operators import replay
from reelhouse.operators.snapshots import applied_files
from reelhouse.schemas import SNAPSHOT_ENTRIES, SNAPSHOT_FILES

T0 = dt.datetime(2026, 12, 1, 14, 0, 0)


def ts(day, minute=0):
    return (T0 + dt.timedelta(days=day, minutes=minute)).isoformat()


# Made-up archive: two channels, deletions and returns, an empty snapshot, a
# replayed file, broken envelopes, in-file duplicates and edited fields.
FILES = [
    ("a_1.json", T0, "chan_a", "UCaaaaaaaaaaaaaaaaaaaaaa", ts(0), 3),
    ("a_2.json", T0 + dt.timedelta(days=1), "chan_a", "UCaaaaaaaaaaaaaaaaaaaaaa", ts(1), 3),
    ("a_2_replay.json", T0 + dt.timedelta(days=2), "chan_a", "UCaaaaaaaaaaaaaaaaaaaaaa", ts(1), 3),
    ("a_3.json", T0 + dt.timedelta(days=3), "chan_a", "UCaaaaaaaaaaaaaaaaaaaaaa", ts(2), 0),
    ("a_4.json", T0 + dt.timedelta(days=4), "chan_a", "UCaaaaaaaaaaaaaaaaaaaaaa", ts(3), 2),
    ("a_5.json", T0 + dt.timedelta(days=5), "chan_a", "UCaaaaaaaaaaaaaaaaaaaaaa", ts(4), 3),
    ("b_1.json", T0, "chan_b", "UCbbbbbbbbbbbbbbbbbbbbbb", ts(0, 30), 2),
    ("b_2.json", T0 + dt.timedelta(days=1), "chan_b", "UCbbbbbbbbbbbbbbbbbbbbbb", ts(1, 30), 2),
    ("b_broken.json", T0 + dt.timedelta(days=2), "chan_b", None, ts(2, 30), 1),
    ("b_badtime.json", T0 + dt.timedelta(days=2), "chan_b", "UCbbbbbbbbbbbbbbbbbbbbbb", "yesterday", 1),
]


def e(file_name, pos, vid, title="t", dur="PT1M", views="10", likes="1", comments=None):
    return (file_name, pos, vid, title, "2026-11-01T00:00:00Z", dur, "1:00", views, likes, comments)


ENTRIES = [
    e("a_1.json", 1, "v1", views="5"), e("a_1.json", 2, "v2", dur="PT30S"), e("a_1.json", 3, "v3"),
    e("a_1.json", 4, "v1", views="6"),                       # later copy wins
    e("a_2.json", 1, "v1", title="t2", views="7"), e("a_2.json", 2, "v2", dur="PT2M"),
    e("a_2.json", 3, None),                                   # no id: ignored
    e("a_2_replay.json", 1, "v1", views="999"),                # same time: one file applies
    # a_3 is empty: everything is deleted
    e("a_4.json", 1, "v1", views="9"), e("a_4.json", 2, "v4", views=None, likes=None),
    e("a_5.json", 1, "v1", views="11"), e("a_5.json", 2, "v4", views="3"),
    e("a_5.json", 3, "v2", dur="PT5S"),
    e("b_1.json", 1, "w1"), e("b_1.json", 2, "w2"),
    e("b_1.json", 2, "w2"),                                   # exact landing repeat
    e("b_2.json", 1, "w1", views="20"),
    e("b_broken.json", 1, "w3"), e("b_badtime.json", 1, "w4"),
]


def _counter(text):
    return 0 if text is None else int(text)


def fold_model(files=None, entries=None):
    files = FILES if files is None else files
    entries = ENTRIES if entries is None else entries
    usable = [f for f in files if f[3] and f[2] and f[4] and f[4][0].isdigit()]
    by_channel = {}
    for f in usable:
        by_channel.setdefault(f[3], []).append(f)
    staging, history, changes = {}, [], []
    for channel, files in by_channel.items():
        applied = {}
        for f in sorted(files, key=lambda f: f[0]):
            applied[f[4]] = f          # greatest file name among equal times
        last_time = None
        for time_text in sorted(applied):
            f = applied[time_text]
            time = dt.datetime.fromisoformat(time_text)
            if last_time is not None and time <= last_time:
                continue
            last_time = time
            snap = {}
            for row in sorted((r for r in entries if r[0] == f[0] and r[2]), key=lambda r: r[1]):
                snap[row[2]] = row
            mine = {v for v, s in staging.items() if s["channel_id"] == channel}
            deleted = mine - set(snap)
            for v in deleted:
                del staging[v]
                history[:] = [h for h in history if h[0] != v]
            inserted = updated = 0
            for v, row in snap.items():
                if v in staging:
                    updated += 1
                    staging[v].update(title=row[3], view_count=_counter(row[7]),
                                      like_count=_counter(row[8]), comment_count=_counter(row[9]),
                                      extraction_date=time)
                else:
                    inserted += 1
                    staging[v] = dict(video_id=v, title=row[3], published_at=dt.datetime(2026, 11, 1),
                                      duration=row[5], duration_readable=row[6],
                                      view_count=_counter(row[7]), like_count=_counter(row[8]),
                                      comment_count=_counter(row[9]), channel_id=channel,
                                      channel_handle=f[2], extraction_date=time, created_at=time)
                history.append((v, _counter(row[7]), _counter(row[8]), _counter(row[9]), time))
            changes.append((f[0], channel, time, len(snap), inserted, updated, len(deleted)))
    return staging, history, changes


def _frames(spark):
    return (spark.createDataFrame(FILES, SNAPSHOT_FILES),
            spark.createDataFrame(ENTRIES, SNAPSHOT_ENTRIES))


def test_staging_matches_fold(spark):
    files, entries = _frames(spark)
    staging, _, _ = fold_model()
    got = {r["video_id"]: r.asDict() for r in replay.staging_state(files, entries).collect()}
    assert got == staging


def test_history_matches_fold(spark):
    files, entries = _frames(spark)
    _, history, _ = fold_model()
    got = sorted(tuple(r) for r in replay.history_state(files, entries).collect())
    assert got == sorted(history)


def test_file_changes_match_fold(spark):
    files, entries = _frames(spark)
    _, _, changes = fold_model()
    p = replay.replay_presence(files, entries)
    got = sorted(tuple(r) for r in replay.file_changes(applied_files(files), p).collect())
    assert got == sorted(changes)


def test_dimension_freezes_first_duration(spark):
    files, entries = _frames(spark)
    dim = {r["video_id"]: r for r in replay.dimension_state(files, entries).collect()}
    # v2 returned in a_5 with PT5S: a new run, so its first duration is PT5S (short).
    assert dim["v2"]["duration"] == "PT5S" and dim["v2"]["duration_label"] == "short"
    assert dim["v1"]["duration_label"] == "long"
    assert dim["v1"]["updated_at"] == dt.datetime.fromisoformat(ts(4))
