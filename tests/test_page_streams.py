"""Page walks in streams against the batch jobs: pages out of order, late retries, restarts."""

import json
import os
import random
import subprocess
import sys

import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tracklink.plans import tags
from tracklink.session import STREAM_DIR_CONF, fresh_folder
from tracklink.sources.tables import SCHEMAS
from tracklink.streaming import page_streams
from tracklink.streaming.tag_stream import tag_catalogue_stream


def text_rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def stream_dir(spark):
    spark.conf.set(STREAM_DIR_CONF, fresh_folder(spark, "streams"))
    yield
    spark.conf.unset(STREAM_DIR_CONF)


@pytest.mark.parametrize("table, stream, batch", [
                                                  ("tag_pages", tag_catalogue_stream, tags.tag_catalogue)])
def test_streams_equal_batch_jobs_after_each_restart(spark, small, stream_dir, table, stream, batch):
    """The table arrives in random thirds, so pages come before earlier ones and retries after later pages."""
    root, pages = fresh_folder(spark, "landed"), spark.read.schema(SCHEMAS[table]).parquet(f"{small}/{table}.parquet")
    for part in range(3):
        pages.filter(F.pmod(F.xxhash64("seq"), F.lit(3)) == part).coalesce(2).write.mode("append").parquet(f"{root}/{table}.parquet")
        assert text_rows(stream(spark, root)) == text_rows(batch(spark, root))


def test_walks_need_no_import_of_the_package(tmp_path):
    """The process that prepares a stream's state may not find this package."""
    cloudpickle.register_pickle_by_value(page_streams)
    (tmp_path / "walk").write_bytes(cloudpickle.dumps(page_streams.PageWalk()))
    script = "import pickle, sys; print(type(pickle.load(open('walk', 'rb'))).__name__, 'tracklink' in sys.modules)"
    found = subprocess.run([sys.executable, "-P", "-c", script], cwd=tmp_path, env=os.environ | {"PYTHONPATH": ""}, capture_output=True, text=True)
    assert found.stdout.split() == ["PageWalk", "False"], found.stderr


def test_a_new_walk_reads_no_state():
    """Pages made up for the test; the state counts what is asked of it."""
    class State(dict):
        asked = 0

        def containsKey(self, key):
            self.asked += 1
            return key in self

        def getValue(self, key):
            self.asked += 1
            return self[key]

        updateValue = dict.__setitem__
        exists = lambda self: 0 in self
        get = lambda self: self[0]
        update = lambda self, value: self.__setitem__(0, value)

    walk = page_streams.PageWalk()
    walk.pages, walk.reached = State(), State()
    rows = pd.DataFrame([(page, page, True, page == 4) for page in (2, 1, 4, 3, 5)], columns=["page", "seq", "usable", "last"])
    assert [len(part) for part in walk.handleInputRows(("w",), iter([rows]), None)] == [4]
    assert walk.pages.asked == 0 and walk.reached[0] == (4,)
    retry = pd.DataFrame([(2, 9, False, False)], columns=rows.columns)
    (changes,) = walk.handleInputRows(("w",), iter([retry]), None)
    assert changes["page"].tolist() == [2, 3, 4] and changes["seq"].isna().all()
