"""The job as it runs on: started from the command line, fed while it runs, stopped."""

import json
import os
import threading
import time

from commentpulse.__main__ import main
from commentpulse.session import path_exists
from commentpulse.streaming.sources import MESSAGE_SCHEMA

HOUR = 3600


def test_follows_arriving_files(spark, scratch):
    """All messages are made up; the last ones only close the windows before them."""
    messages = f"{scratch}/data/comment_messages.parquet"

    def arrive(n, t):
        payload = json.dumps({"commentID": n, "articleID": "A", "createDate": t, "depth": 1, "userID": 1, "commentType": "comment"})
        spark.createDataFrame([(n, 0, n, None, None, payload)], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(messages)

    arrive(1, 10)
    before = {q.id for q in spark.streams.active}
    job = threading.Thread(target=main, daemon=True, args=([
        "top-articles", "--data", f"{scratch}/data", "--out", f"{scratch}/out", "--follow", "1 second", "--delay", "0 seconds"],))
    job.start()
    folder, until, n = f"{scratch}/out/results/topArticles1h", time.monotonic() + 180, 2
    try:
        while not path_exists(spark, folder) and time.monotonic() < until:
            arrive(n, n * 100 * HOUR)
            n += 1
            time.sleep(5)
        while time.monotonic() < until and not (rows := [r.value for r in spark.read.text(folder).collect()]):
            time.sleep(1)
    finally:
        for q in spark.streams.active:
            if q.id not in before:
                q.stop()
        spark.streams.resetTerminated()
    assert job.is_alive() or rows
    assert json.loads(min(rows, key=lambda r: json.loads(r)["ts"]))["artID_1"] == "A"
    assert not os.path.exists(f"{scratch}/out/results/topUserRatings24h")
