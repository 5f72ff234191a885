"""Case-variant consolidation: survivors, attribute borrowing, fact repointing."""

from playledger.model import empty_model
from playledger.operators import consolidate as K
from playledger.operators import quality as Q


def build(spark, artists, tracks, plays):
    m = empty_model(spark)
    return (spark.createDataFrame(artists, m.artist.schema), spark.createDataFrame(tracks, m.track.schema),
            spark.createDataFrame(plays, m.play.schema), spark.createDataFrame([], m.chart.schema))


def test_most_played_variant_survives_with_pooled_plays(spark):
    # Echo (3 plays), Echo (3), ECHO (5) at distinct epochs: the ECHO row survives with 11.
    artists = [(1, "Echo", "m1", None), (2, "Echo", None, "x2"), (3, "ECHO", None, None)]
    tracks = [(10, "Song", "", 1, None, None, None), (20, "Song", None, 2, "s2", True, None),
              (30, "SONG", "Al", 3, None, None, None)]
    plays = [(u, 10, 0) for u in range(1, 4)] + [(u, 20, 0) for u in range(4, 7)] + \
            [(u, 30, 0) for u in range(7, 12)]
    a, t, p, c = build(spark, artists, tracks, plays)
    surv = {r.artist_id: r.survivor_id for r in K.artist_survivors(a, t, p).collect()}
    assert surv == {1: 3, 2: 3, 3: 3}
    a2, t2, c2 = K.merge_artists(a, t, p, c)
    rows = a2.collect()
    assert [(r.artist_id, r.name, r.mbid, r.ext_artist_id) for r in rows] == [(3, "ECHO", None, "x2")]
    t3, p3, _ = K.merge_tracks(t2, p, c2)
    tr = t3.collect()
    # Namesakes pool first (3 + 3 beats 5), so 'Song' survives the case pass with 11.
    assert len(tr) == 1 and tr[0].track_id == 10 and p3.count() == 11
    # Plain COALESCE: the survivor's own '' album stays; missing id and flag are borrowed.
    assert (tr[0].album, tr[0].ext_track_id, tr[0].in_library) == ("", "s2", True)
    assert Q.duplicate_artist_groups(a2).count() == 0 and Q.duplicate_track_groups(t3).count() == 0


def test_colliding_plays_keep_one(spark):
    artists = [(1, "Echo", None, None)]
    tracks = [(10, "Song", None, 1, None, False, None), (11, "SONG", None, 1, None, False, None)]
    plays = [(100, 10, 0), (100, 11, 0), (101, 11, 0)]
    a, t, p, c = build(spark, artists, tracks, plays)
    mapping = K.track_mapping_one_pass(a, t, p)
    out = sorted(tuple(r) for r in K.repoint_plays(p, mapping).select("uts", "track_id").collect())
    assert out == [(100, 11), (101, 11)]


def test_migration_is_idempotent(spark):
    artists = [(1, "Echo", None, None), (2, "echo", None, None)]
    tracks = [(10, "Song", None, 1, None, False, None), (11, "song", None, 2, None, False, None)]
    plays = [(100, 10, 0), (100, 11, 0), (200, 11, 0)]
    a, t, p, c = build(spark, artists, tracks, plays)
    a1, t1, c1 = K.merge_artists(a, t, p, c)
    t1, p1, c1 = K.merge_tracks(t1, p, c1)
    a2, t2, c2 = K.merge_artists(a1, t1, p1, c1)
    t2, p2, _ = K.merge_tracks(t2, p1, c2)
    assert sorted(map(tuple, a1.collect())) == sorted(map(tuple, a2.collect()))
    assert sorted(map(tuple, t1.collect())) == sorted(map(tuple, t2.collect()))
    assert sorted(map(tuple, p1.collect())) == sorted(map(tuple, p2.collect()))
