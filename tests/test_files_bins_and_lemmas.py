"""Headed text files, histogram bins on their edges, and noun forms that only look like plurals."""

from __future__ import annotations

import base64
import glob
import os
import tempfile

import pytest
from pyspark.errors import NumberFormatException
from pyspark.sql import DataFrameReader
from pyspark.sql.types import LongType

from sparkfolio.operators.profile import equal_width_histogram
from sparkfolio.sources.csv import read_headed_csv
from sparkfolio.sources.images import read_image_folder
from sparkfolio.sources.workbooks import typed_cell


def test_columns_follow_each_files_header(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    files = {
        "a.csv": 'id,name,score\n1," a, ""b""\nc\u00e9 ",2.5\n2,,\n2,,\n3,"",0\n',
        "b.csv": 'score,id,name\n7.25,4,\u00fc\n',
        "c.csv": "name,score,id\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="latin-1", newline="") as f:
            f.write(text)
    rows = read_headed_csv(spark, folder, "id long, name string, score double", encoding="ISO-8859-1").collect()
    assert sorted(map(tuple, rows), key=str) == [(1, ' a, "b"\nc\u00e9 ', 2.5), (2, None, None), (2, None, None), (3, "", 0.0), (4, "\u00fc", 7.25)]


def test_a_value_on_an_edge_is_in_the_upper_bin(spark):
    values = spark.createDataFrame([(0.0,), (23.0,), (46.0,)], "v double")
    filled = {r.bin for r in equal_width_histogram(values, "v", 30).where("count > 0").collect()}
    assert filled == {0, 15, 29}


def test_whole_numbers_in_spreadsheet_notation(spark):
    cells = spark.createDataFrame([("115.0",), ("1.15E2",), ("9007199254740993",), (None,)], "n string")
    got = [row[0] for row in cells.select(typed_cell("n", LongType())).collect()]
    assert got == [115, 115, 9007199254740993, None]
    for wrong in ("1.5", "heavy"):
        with pytest.raises(NumberFormatException):
            spark.createDataFrame([(wrong,)], "n string").select(typed_cell("n", LongType())).collect()


#: One white pixel.
PIXEL = base64.b64decode("iVBORw0KGgoAAAANSUhEUgAAAAEAAAABCAIAAACQd1PeAAAADElEQVR4nGP4//8/AAX+Av4N70a4AAAAAElFTkSuQmCC")


def test_images_are_listed_by_class_folder(spark, tmp_path, monkeypatch):
    loaded, load = [], DataFrameReader.load
    monkeypatch.setattr(DataFrameReader, "load", lambda self, path: loaded.append(path) or load(self, path))
    for name in ("b c/1.png", "b c/2.png", "a/3.png", "beside.png"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(PIXEL)
    (tmp_path / "a/broken.png").write_bytes(b"no image")
    images = read_image_folder(spark, str(tmp_path))
    assert sorted((os.path.basename(r.path), r.label, bytes(r.data)) for r in images.collect()) == [(f"{i}.png", label, b"\xff" * 3) for i, label in ((1, 1), (2, 1), (3, 0))]
    assert len(glob.glob(loaded[0])) == 3  # two folders and the file beside them, not each image
