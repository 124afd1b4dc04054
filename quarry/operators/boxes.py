"""Boxes round the objects in grey images.

The default detector takes neighbouring bright pixels of nearly the same grey for
one object, so shapes that overlap stay apart if their greys differ.  All images
of a batch are labelled together with a few NumPy steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.session import ship_package
from quarry.sources.tables import Tables

#: Greys from here on are bright; the ground stays well below.
BRIGHT = 64
#: Greys that differ by no more belong to one object.
NEAR = 8
#: An object of so many pixels is as likely a speck as not.
SPECK = 8
#: Least share of its box that a shape fills, by class; a disc fills pi / 4.
CLASSES = (("rectangle", 0.9), ("disc", 0.7), ("other", 0.0))
IMAGES = 256

Detector = Callable[[pa.RecordBatch], dict[str, np.ndarray]]


def label_regions(first: np.ndarray, width: np.ndarray, grey: np.ndarray) -> np.ndarray:
    """For every pixel, the first pixel of its region, or -1 for dark ones.

    Image ``k`` has the pixels ``first[k]`` to ``first[k + 1]``, row by row;
    pixels touch at their sides.
    """
    image = np.repeat(np.arange(len(width)), np.diff(first))
    at, place = np.arange(len(grey)), np.arange(len(grey)) - first[image]
    across = at[(place + 1) % width[image] != 0]
    across = across[across + 1 < first[image[across] + 1]]
    down = at[at + width[image] < first[image + 1]]
    one, other = np.concatenate([across, down]), np.concatenate([across + 1, down + width[image[down]]])
    level = grey.astype(np.int16)
    linked = (level[one] >= BRIGHT) & (level[other] >= BRIGHT) & (abs(level[one] - level[other]) <= NEAR)
    one, other, label = one[linked], other[linked], at.copy()
    while True:
        least = np.minimum(label[one], label[other])
        new = label.copy()
        np.minimum.at(new, label[one], least)
        np.minimum.at(new, label[other], least)
        new = new[new]
        if (new == label).all():
            return np.where(level >= BRIGHT, label, -1)
        label = new


def region_boxes(images: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Boxes of all regions: row of the image, place and size, class and probability."""
    width, height = (images[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("width", "height"))
    pixels = [np.frombuffer(p.as_py() or b"", dtype=np.uint8)[:w * h] for p, w, h in zip(images["pixels"], width, height)]
    first = np.append(0, np.cumsum([len(p) for p in pixels]))
    label = label_regions(first, np.maximum(width, 1), np.concatenate(pixels) if pixels else np.zeros(0, np.uint8))
    bright = np.flatnonzero(label >= 0)
    region, number = np.unique(label[bright], return_inverse=True)
    row = np.searchsorted(first, region, side="right") - 1
    place = bright - first[row[number]]
    x, y = place % width[row[number]], place // width[row[number]]
    low_x, low_y, high_x, high_y = (np.full(len(region), fill) for fill in (1 << 30, 1 << 30, -1, -1))
    for of, values, out in ((np.minimum, x, low_x), (np.minimum, y, low_y), (np.maximum, x, high_x), (np.maximum, y, high_y)):
        of.at(out, number, values)
    area, box_width, box_height = np.bincount(number, minlength=len(region)), high_x - low_x + 1, high_y - low_y + 1
    filled = area / (box_width * box_height)
    kinds = np.array([name for name, _ in CLASSES], dtype=object)
    kind = kinds[(filled[:, None] >= [share for _, share in CLASSES]).argmax(axis=1)] if len(region) else kinds[:0]
    return {"row": row, "x": low_x, "y": low_y, "box_width": box_width, "box_height": box_height, "class": kind, "probability": area / (area + SPECK)}


def detect_objects(images: DataFrame, make_detector: Callable[[], Detector] = lambda: region_boxes, least_probability: float = 0.5) -> DataFrame:
    """One row per object found with more than ``least_probability``.

    ``make_detector`` runs once per task; a detector gets Arrow batches of
    ``width``, ``height`` and ``pixels`` (a byte each, row by row) and returns
    boxes with the row of their image.  Missing pixels at the end are not looked
    at; images without size or pixels have no objects.
    """
    ship_package(images.sparkSession)
    kind = images.schema["image_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detector = make_detector()
        for batch in batches:
            for start in range(0, batch.num_rows, IMAGES):
                part = batch.slice(start, IMAGES)
                found = detector(part)
                keep = found["probability"] > least_probability
                row = pa.array(found.pop("row")[keep], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part["image_id"].take(row), part["object_name"].take(row), *[pa.array(found[c][keep], t) for c, t in BOX.items()]], names=["image_id", "object_name", *BOX])

    known = images.where("width > 0 AND height > 0 AND pixels IS NOT NULL").select("image_id", "object_name", "width", "height", "pixels")
    return known.mapInArrow(run, f"image_id {kind}, object_name string, x int, y int, box_width int, box_height int, class string, probability double")


BOX = {"x": pa.int32(), "y": pa.int32(), "box_width": pa.int32(), "box_height": pa.int32(), "class": pa.string(), "probability": pa.float64()}


def object_detection_boxes_job(spark, root):
    return detect_objects(Tables(spark, root).scene_images)
