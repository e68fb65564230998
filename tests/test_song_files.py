"""The song catalog read from a file per song."""

from __future__ import annotations

import json

from beatstar.sources import feeds


def test_small_files_share_tasks_and_stray_files_are_left_out(spark, tmp_path):
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = [f"song_data/A/{i % 7}/B/TR{i:04}.json" for i in range(40 * tasks)]
    for name in [*names, "song_data/A/0/stray.json", "song_data/A/0/B/TR1.txt"]:
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps({"song_id": name}))
    listing = spark.conf.get(feeds.LISTING_TASKS)
    songs = feeds.read_song_json(spark, str(tmp_path))
    assert songs.rdd.getNumPartitions() <= tasks
    assert sorted(songs.select("song_id", "file_path").collect()) == [(name, name) for name in sorted(names)]
    assert spark.conf.get(feeds.LISTING_TASKS) == listing
