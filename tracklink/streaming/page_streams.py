"""Page walks over landed pages that arrive as a stream, without reading a page twice.

Two queries read the stream. One parses each batch's own pages into rows and appends them, whether or not their turn has come. The
other keeps each walk's state: which response counts for every page, and how far the walk has come. It emits only what
changed: pages that joined the walk, left it, or are now read from another response. The current table is the parsed rows
of the responses that the latest changes name. So a page may arrive before earlier ones, and a later retry may replace a page,
end the walk earlier or let it go on.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from tracklink.session import ship_package, stream_folder
from tracklink.streaming.runner import BATCH_COLUMN, batch_writer, latest_per_key, run_available, stream_table

STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

CHANGES = "walk string, page int, seq bigint"


class PageWalk(StatefulProcessor):
    """Follows one walk: pages 1, 2, ... up to the first one that is missing or unusable, or that is the last.

    Rows are (walk, page, seq, usable, last); of a page, the row with the highest ``seq`` counts. Changes are (walk, page, seq),
    ``seq`` being NULL for a page that left the walk. Each costs a few state reads, however long the walk is.
    """

    def init(self, handle) -> None:
        self.pages = handle.getMapState("pages", "page int", "seq bigint, usable boolean, last boolean")
        self.reached = handle.getValueState("reached", "page int")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[dict]:
        import pandas as pd

        # A walk seen for the first time has nothing to read, and no page is read or written twice.
        new_walk = not self.reached.exists()
        known, changed = {}, set()

        def look(page: int) -> tuple | None:
            if page not in known:
                known[page] = None if new_walk or not self.pages.containsKey((page,)) else self.pages.getValue((page,))
            return known[page]

        for batch in rows:
            for row in batch.itertuples():
                page, old = int(row.page), look(int(row.page))
                if old is None or old[0] < row.seq:
                    known[page] = (int(row.seq), bool(row.usable), bool(row.last))
                    changed.add(page)
        for page in changed:
            self.pages.updateValue((page,), known[page])
        before = 0 if new_walk else self.reached.get()[0]
        # Of the pages walked before, only changed ones can end the walk earlier.
        now = before
        for page in changed:
            if page <= before:
                _, usable, last = known[page]
                now = min(now, page - 1 if not usable else page if last else before)
        while not (now > 0 and look(now)[2]) and look(now + 1) and look(now + 1)[1]:
            now += 1
            changed.add(now)
        self.reached.update((now,))
        found = [(key[0], page, look(page)[0]) for page in sorted(changed) if page <= now]
        found += [(key[0], page, None) for page in range(now + 1, before + 1)]
        yield pd.DataFrame(found, columns=["walk", "page", "seq"]).astype({"page": "int32", "seq": "Int64"})

    def close(self) -> None:
        pass


def walk_changes(pages: DataFrame) -> DataFrame:
    """The changes of all walks in a stream of (walk, page, seq, usable, last)."""
    # Spark prepares the state in a process that can't import this package, so the class itself is sent.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return pages.groupBy("walk").transformWithStateInPandas(PageWalk(), CHANGES, "Update", "None")


def _state_session(spark: SparkSession) -> SparkSession:
    """A session of the same application with the state store that page walks need."""
    session = spark.newSession()
    for name in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(name, spark.conf.get(name))
    session.conf.set(STORE_CONF, ROCKSDB_STORE)
    return session


def walked_rows(spark: SparkSession, root: str, table: str, name: str, walk: list[str], pages: Callable[[DataFrame], DataFrame],
                rows: Callable[[DataFrame], DataFrame], on_batch: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Streams what has arrived of ``table`` and returns the rows of all pages that are now part of a walk.

    ``pages`` gives each response that counts for its page with (seq, page, usable, last) beside the columns of ``walk``;
    ``rows`` gives the rows of responses, with their ``seq``. ``on_batch`` gets the written rows of each batch.
    """
    ship_package(spark)
    folder = stream_folder(spark, name)

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch_writer(f"{folder}/rows")(batch, batch_id)
        if on_batch:
            on_batch(batch.sparkSession.read.parquet(f"{folder}/rows/{BATCH_COLUMN}={batch_id}"), batch_id)

    run_available(rows(stream_table(spark, root, table)), keep, f"{folder}/rows-checkpoint", output_mode="append")
    key: Column = F.to_json(F.struct(*walk))
    states = pages(stream_table(_state_session(spark), root, table)).select(key.alias("walk"), "page", "seq", "usable", "last")
    run_available(walk_changes(states), batch_writer(f"{folder}/changes"), f"{folder}/changes-checkpoint")
    current = latest_per_key(spark.read.parquet(f"{folder}/changes"), ["walk", "page"]).filter("seq is not null").select("seq")
    return spark.read.parquet(f"{folder}/rows").drop(BATCH_COLUMN).join(current, "seq", "left_semi")
