"""Delivered files: held against a manifest, loaded and profiled, on small made-up files."""

from __future__ import annotations

import hashlib

import pytest
from tessera.sources.published import latest_version, publish, published_folder, read_published


REQUIRED = (("a.csv", 5, 2), ("b.csv", 1, 1))
FILES = {
    # a byte order mark, a quoted line break, doubled quotes and a blank line
    "one/a.csv": '\ufeffid,note\r\n1,"two\nlines, ""quoted"""\r\n\r\n2, x \r\n',
    "one/b.csv": "k\n",
    # the columns in another order, one more, and one that differs in case only
    "two/a.csv": "note,id,ID\nNA,3,true\n,-4,False\n",
    "two/b.csv": "k\n7\n8,9\n",
    "three/a.csv": "<html>,\n1,2\n",
    "three/b.csv": "",
    "four/readme.txt": "no table",
    "a.csv": "id\n1\n",
    "b.csv": 'k\n"never closed\n5',
}


@pytest.fixture()
def landing(tables):
    return tables({"landing_files": (list(FILES.items()), "path string, content string")})


def test_readers_open_the_version_published_last(spark, tmp_path):
    folder = published_folder(spark, "numbers", str(tmp_path))
    with pytest.raises(FileNotFoundError):
        latest_version(spark, folder)
    for n in (3, 5):
        spark.range(n).write.parquet(f"{folder}/versions/v{n}/t.parquet")
        publish(spark, folder, f"{folder}/versions/v{n}")
        assert read_published(spark, folder, "t").count() == n
    spark.range(9).write.parquet(f"{folder}/versions/v9/t.parquet")
    assert read_published(spark, folder, "t").count() == 5
