"""Folder-per-class image collections read with Spark's image data source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The number of classes is a folder count, small enough to hold as a literal map.
MAX_CLASSES = 10_000


def read_image_folder(spark: SparkSession, root: str) -> DataFrame:
    """One row per decodable image under ``root/<class>/``: path, class name, class index
    (classes indexed in alphabetical order), height, width, channels and BGR bytes.

    Only the class folders are matched one by one; their files are listed by folder."""
    images = spark.read.format("image").option("dropInvalid", True).load(f"{root.rstrip('/')}/*")
    place = F.split(F.col("image.origin"), "/")
    cls = F.element_at(place, -2)
    rows = images.select(
        F.col("image.origin").alias("path"), cls.alias("class_name"), F.col("image.height").alias("height"),
        F.col("image.width").alias("width"), F.col("image.nChannels").alias("channels"), F.col("image.data").alias("data"),
        F.size(place).alias("depth"),
    )
    found = rows.select("depth", "class_name").distinct().limit(MAX_CLASSES + 2).collect()
    deepest = max((r["depth"] for r in found), default=0)  # files beside the class folders lie one level higher
    rows = rows.where(F.col("depth") == deepest).drop("depth")
    names = sorted(r["class_name"] for r in found if r["depth"] == deepest)
    if len(names) > MAX_CLASSES:
        raise ValueError("too many class folders")
    index = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i))]) if names else None
    label = F.element_at(index, F.col("class_name")) if index is not None else F.lit(None)
    return rows.withColumn("label", label.cast("int"))
