import numpy as np

from quarry.operators.boxes import BRIGHT, NEAR, detect_objects, object_detection_boxes_job


def plain_boxes(width, height, pixels):
    """Boxes of more than eight pixels by a flood fill."""
    grey = {(k % width, k // width): v for k, v in enumerate(pixels[:width * height]) if v >= BRIGHT}
    out = []
    while grey:
        start = next(iter(grey))
        todo, region = [(start, grey.pop(start))], []
        while todo:
            (x, y), level = todo.pop()
            region.append((x, y))
            for near in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)):
                if near in grey and abs(grey[near] - level) <= NEAR:
                    todo.append((near, grey.pop(near)))
        xs, ys = zip(*region)
        if len(region) > 8:
            out.append((min(xs), min(ys), max(xs) - min(xs) + 1, max(ys) - min(ys) + 1))
    return sorted(out)


def boxes(rows):
    out = {}
    for r in rows:
        out.setdefault(r.image_id, []).append((r.x, r.y, r.box_width, r.box_height))
    return {k: sorted(v) for k, v in out.items()}


def test_boxes_match_a_flood_fill(spark):
    """Images here are made up: shapes that overlap, specks, and data that ends early."""
    draw = np.random.default_rng(4)
    rows = [(900, "empty", 5, 5, b""), (901, "none", 5, 5, None), (902, "dark", 4, 4, bytes(16)), (903, "flat", 0, 3, b"\xff" * 9)]
    for k in range(60):
        w, h = (int(v) for v in draw.integers(8, 40, 2))
        image = draw.integers(0, 40, (h, w))
        for _ in range(draw.integers(0, 6)):
            x, y, a, b = (int(v) for v in draw.integers(1, 20, 4))
            image[y:y + b, x:x + a] = draw.choice([100, 150, 200, 250])
        image[draw.random((h, w)) < 0.02] = 220
        rows.append((k, f"image {k}", w, h, image.astype(np.uint8).tobytes()[:w * h - (k % 5 == 0) * 3 * w // 2]))
    found = detect_objects(spark.createDataFrame(rows, "image_id long, object_name string, width int, height int, pixels binary").repartition(3)).collect()
    assert boxes(found) == {k: b for k, _, w, h, p in rows if (b := plain_boxes(w, h, p or b"") if w else [])}


def test_classes_and_another_detector(spark):
    y, x = np.mgrid[:30, :30]
    disc = np.where((x - 15) ** 2 + (y - 15) ** 2 <= 100, 200, 0).astype(np.uint8)
    images = spark.createDataFrame([(1, "disc", 30, 30, disc.tobytes()), (2, "box", 30, 30, np.pad(np.full((9, 20), 99, np.uint8), ((0, 21), (10, 0))).tobytes())],
                                   "image_id long, object_name string, width int, height int, pixels binary")
    assert {(r.image_id, r["class"]) for r in detect_objects(images).collect()} == {(1, "disc"), (2, "rectangle")}
    whole = lambda b: {"row": np.arange(b.num_rows), "x": np.zeros(b.num_rows, int), "y": np.zeros(b.num_rows, int), "box_width": b["width"].to_numpy(),
                       "box_height": b["height"].to_numpy(), "class": np.full(b.num_rows, "image", object), "probability": np.linspace(0.5, 1, b.num_rows)}
    assert detect_objects(images.coalesce(1), lambda: whole).count() == 1


def test_all_images(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.01/scene_images.parquet").collect()
    assert boxes(object_detection_boxes_job(spark, f"{data_dir}/sf0.01").collect()) == {r.image_id: b for r in rows if (b := plain_boxes(r.width, r.height, r.pixels))}
