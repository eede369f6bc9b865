"""Generate small test datasets containing every table. All rows are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 1_440 * MICROS_PER_MINUTE
FEED_START_MICROS = 20_000 * MICROS_PER_DAY

# Deliberately malformed synthetic input lines.
MALFORMED_LINES = [
    "",
    ",",
    "1,",
    ",2",
    "12",
    "x,y",
    "1,2,3",
    "1.,2",
    "1e3,2",
    "NaN,1",
    " 1,2",
    "1, 2",
    "1,2\t",
    "1,2d",
    "--1,2",
    "\N{MINUS SIGN}1,2",
    "\N{ARABIC-INDIC DIGIT ONE},2",
    "1,2\N{LINE SEPARATOR}",
    "\N{BYTE ORDER MARK}1,2",
    "9" * 400 + ",2",
]
EDGE_CASE_LINES = ["-1.5,+.5", "007,0", "0.0002,99", "1." + "0" * 400 + ",2"]
INVALID_POSITIONS = [
    (None, 1.0),
    (9e9, None),
    (NAN, -9e9),
    (INF, 2.0),
    (3.0, -INF),
    (None, None),
]

# Synthetic JSON payloads that are deliberately malformed or do not match the expected schema.
BAD_JSON = [
    None,
    "",
    "{",
    '{"k": "5"}',
    '{"k": true}',
    '{"k": 1} x',
    "{'k': 1}",
    '{"a": {"k": 1}}',
]


def generate_skewed_positions(rng: np.random.Generator, n: int) -> np.ndarray:
    """Generate skewed 2D points in [0, 128], about a third of them at a single position.

    The rest form Gaussian blobs, a constant-y line, two remote clusters and uniform noise.
    """
    blobs = rng.normal(rng.choice([24.0, 56.0], (n // 2, 2)), 4.0)
    line = np.column_stack([rng.uniform(10, 70, n // 8), np.full(n // 8, 80.0)])
    remote_clusters = rng.normal(
        np.repeat([[112.0, 112.0], [112.0, 16.0]], 5, axis=0), 0.3
    )
    noise = rng.integers(0, 129, (n // 40, 2))
    hotspot = np.tile([40.1, 40.3], (n // 3, 1))
    return rng.permutation(
        np.vstack([blobs, line, remote_clusters, noise, hotspot, [[0, 0], [128, 128]]])
    )


def write_skewed(folder: Path) -> None:
    """Write a dataset with hot keys, ties, duplicates and every kind of invalid row."""
    rng = np.random.default_rng(7)
    history = generate_skewed_positions(rng, 3_000).round(3).tolist()
    feed = (generate_skewed_positions(rng, 1_200) * 1.05 - 2).round(3).tolist()
    _write(
        folder, history + INVALID_POSITIONS, feed + INVALID_POSITIONS, EDGE_CASE_LINES
    )


def write_identical(folder: Path) -> None:
    """Write a dataset of identical points, so both axes are constant and all scores are equal."""
    _write(folder, [(0.1, 0.7)] * 333, [(0.1, 0.7)] * 77, [])


def write_tiny(folder: Path) -> None:
    """Write a dataset with fewer points than the number of neighbours or cluster centres."""
    _write(
        folder,
        [(1.0, 5.0), (2.0, 5.0), (4.0, 5.0), *INVALID_POSITIONS],
        [(9.0, 9.0)],
        [],
    )


def write_unusable(folder: Path) -> None:
    """Write a dataset with valid feed points but no valid historical points."""
    _write(folder, INVALID_POSITIONS, [(1.0, 2.0), (3.0, 4.0)], [])


DATASET_WRITERS = {
    "skewed": write_skewed,
    "identical": write_identical,
    "tiny": write_tiny,
    "unusable": write_unusable,
}


def _write(folder: Path, history: list, feed: list, extra_lines: list[str]) -> None:
    rng = np.random.default_rng(11)
    points = _make_points(rng, history, first_id=-50)
    lines = _lines(
        rng, [f"{x},{y}" for x, y in history] + extra_lines + MALFORMED_LINES * 2
    )
    tables = {
        "points": points,
        "point_feed": _make_feed(rng, feed, first_id=3 * len(history) - 140),
        "plain_lines": lines,
        "hard_lines": lines,
        "feature_vectors": _vectors(rng, points),
        "sources": _make_sources(),
        "point_reviews": _make_reviews(rng, points),
        "centers": _centers(rng),
        "landmarks": _make_landmarks(rng),
        "events": _make_events(rng, history),
    }
    for name, table in tables.items():
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part, row_indices in enumerate(
            np.array_split(np.arange(table.num_rows), 3)
        ):
            pq.write_table(
                table.take(row_indices), folder / f"{name}.parquet" / f"{part}.parquet"
            )


def _make_points(rng: np.random.Generator, positions: list, first_id: int) -> pa.Table:
    n = len(positions)
    source_ids = np.where(rng.random(n) < 0.4, 1, rng.integers(2, 12, n))
    observed_at = FEED_START_MICROS + 15 * MICROS_PER_MINUTE * rng.integers(
        0, 3 * 96, n
    )
    x, y = zip(*positions)
    return pa.table(
        {
            "point_id": first_id + 3 * np.arange(n),
            "source_id": pa.array(source_ids, mask=rng.random(n) < 0.03),
            "observed_at": pa.array(
                observed_at, TIMESTAMP_TYPE, mask=rng.random(n) < 0.03
            ),
            "x": pa.array(x, pa.float64()),
            "y": pa.array(y, pa.float64()),
        }
    )


def _make_feed(rng: np.random.Generator, positions: list, first_id: int) -> pa.Table:
    """Build a feed with duplicate and late-arriving rows.

    A third of the rows share one arrival time. Some others are exactly one day late,
    or one day plus a microsecond.
    """
    points = _make_points(rng, positions, first_id)
    n = len(positions)
    observed_at = (
        points["observed_at"].cast(pa.int64()).fill_null(FEED_START_MICROS).to_numpy()
    )
    received_at = observed_at + rng.choice(
        [0, MICROS_PER_MINUTE, -MICROS_PER_MINUTE, MICROS_PER_DAY, MICROS_PER_DAY + 1],
        n,
    )
    received_at[::3] = FEED_START_MICROS + 2 * MICROS_PER_DAY
    feed = points.add_column(3, "received_at", pa.array(received_at, TIMESTAMP_TYPE))
    return feed.take(np.append(np.arange(n), rng.integers(0, n, n // 3 + 1)))


def _lines(rng: np.random.Generator, lines: list[str]) -> pa.Table:
    file_names = rng.choice(["a.txt", "A.txt", "b.txt"], len(lines))
    return pa.table({"file_name": file_names, "line": lines})


def _vectors(rng: np.random.Generator, points: pa.Table) -> pa.Table:
    """Embed each point nonlinearly in 12 dimensions (one constant) and append malformed vectors."""
    coords = np.column_stack([points["x"].to_numpy(), points["y"].to_numpy()])
    sine_features = np.sin(
        np.nan_to_num(coords, posinf=0, neginf=0) @ rng.normal(0, 0.03, (2, 9))
    )
    features = np.column_stack(
        [coords, np.full(len(coords), 3.3), sine_features]
    ).tolist()
    features += [None, [], [1.0] * 11, [1.0] * 13, [None] + [1.0] * 11]
    return pa.table(
        {
            "vector_id": 2**40 - np.arange(len(features)),
            "source_id": pa.array(
                points["source_id"].to_pylist() + [1] * 5, pa.int64()
            ),
            "features": pa.array(features, pa.list_(pa.float64())),
        }
    )


def _make_sources() -> pa.Table:
    return pa.table(
        {
            "source_id": np.arange(1, 9),
            "site": ["north", None, "", " NORTH ", "south", "east", "west", "north"],
            "n_clusters": pa.array([6, None, 0, -2, 1, 3, 100_000, 2], pa.int32()),
            "factor": [3.0, 2.5, None, 0.0, NAN, INF, 4.0, -1.0],
        }
    )


def _make_reviews(rng: np.random.Generator, points: pa.Table) -> pa.Table:
    """Build noisy reviews that label high-y points as anomalies; a third target a single point."""
    n = 2 * points.num_rows
    point_indices = np.where(
        rng.random(n) < 0.33, 0, rng.integers(0, points.num_rows, n)
    )
    is_anomaly = (points["y"].to_numpy()[point_indices] > 62) ^ (rng.random(n) < 0.05)
    return pa.table(
        {
            "review_id": rng.permutation(n),
            "point_id": points["point_id"].to_numpy()[point_indices]
            + (rng.random(n) < 0.02),
            "reviewed_at": pa.array(
                FEED_START_MICROS + MICROS_PER_DAY * rng.integers(0, 3, n),
                TIMESTAMP_TYPE,
            ),
            "is_anomaly": pa.array(is_anomaly, mask=rng.random(n) < 0.1),
        }
    )


def _centers(rng: np.random.Generator) -> pa.Table:
    """Build the cluster centres for three models.

    Each model includes a duplicate pair of centres, a centre on each remote cluster,
    and a centre with no assigned points next to one of those clusters.
    """
    fixed_centers = [
        [0.3125, 0.3125],
        [0.3125, 0.3125],
        [0.875, 0.875],
        [0.875, 0.125],
        [0.875, 0.1],
    ]
    models = [
        np.vstack([fixed_centers, rng.integers(2, 22, (k - 5, 2)) / 32])
        for k in (50, 70, 100)
    ]
    model_names = [f"k{len(model)}" for model in models for _ in model]
    x, y = np.vstack(models).T
    cluster_ids = 2**33 + 7 * rng.permutation(len(model_names))
    return pa.table(
        {"cluster_id": cluster_ids, "model": model_names, "center_x": x, "center_y": y}
    )


def _make_landmarks(rng: np.random.Generator) -> pa.Table:
    x, y = np.rint(rng.normal(rng.choice([24.0, 40.0, 56.0], (2, 400)), 4.0)) / 128
    return pa.table(
        {"landmark_id": rng.permutation(400) - 9, "scaled_x": x, "scaled_y": y}
    )


def _make_events(rng: np.random.Generator, positions: list) -> pa.Table:
    values = [x and x * x - 900 for x, _ in positions] + [1.0] * len(BAD_JSON)
    props = [f'{{"unit": "m", "k": {y}}}' for _, y in positions] + BAD_JSON
    event_types = rng.choice(
        np.array(["view", "View", "view ", None]), len(values)
    ).tolist()
    return pa.table(
        {
            "event_id": np.arange(len(values)) // 2,
            "event_type": pa.array(event_types, pa.string()),
            "value": pa.array(values, pa.float64()),
            "props": props,
        }
    )
