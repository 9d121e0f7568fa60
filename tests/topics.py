"""File-backed impression and click topics for sending synthetic records between job runs."""

import pyarrow.parquet as pq

from adtally.sources.topics import stream_folders
from adtally.streaming.runner import Run
from tests import traffic
from tests.traffic import SECOND, START

ONCE = Run(seconds=None, trigger=None, partitions=1)


class Topics:
    def __init__(self, spark, root):
        self._spark = spark
        self._root = root
        self._sent = 0
        self.output = str(root / "output")
        for topic in ("impressions", "clicks"):
            (root / topic).mkdir()

    def send(self, topic, offset_seconds, payload):
        self.send_file(
            topic, [(self._sent, START + offset_seconds * SECOND, payload.encode())]
        )

    def send_file(self, topic, records):
        table = traffic.build_arrow_table("click_log", records)
        pq.write_table(table, self._root / topic / f"{self._sent}.parquet")
        self._sent += 1

    def stream(self, **options):
        topic_dirs = (f"{self._root}/impressions", f"{self._root}/clicks")
        return stream_folders(self._spark, *topic_dirs, **options)

    def run(self, job, **options):
        return job(self.stream(), output=self.output, run=ONCE, **options)
