"""Common table expressions (CTEs) shared by the DuckDB reference queries.

These are brute-force implementations that share no code with the Spark operators. Scaled
coordinates are named `sx` and `sy`.
"""

_NUMBER_PATTERN = "[+-]?([0-9]*[.])?[0-9]+"


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final SELECT."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def distance(x: str, y: str, prefix: str = "") -> str:
    """Return SQL for the squared distance from (`sx`, `sy`), qualified by `prefix`, to (x, y)."""
    return f"({prefix}sx - {x}) * ({prefix}sx - {x}) + ({prefix}sy - {y}) * ({prefix}sy - {y})"


def valid_points_cte(name: str, source: str) -> str:
    return f"{name} AS (SELECT * FROM {source} WHERE isfinite(x) AND isfinite(y))"


def classified_lines_cte(name: str, source: str) -> str:
    """Build a CTE that adds the parsed `x` and `y` and a `valid` flag to every line."""
    return f"""{name} AS (
        SELECT *, TRY_CAST(split_part(line, ',', 1) AS DOUBLE) AS x,
            TRY_CAST(split_part(line, ',', 2) AS DOUBLE) AS y,
            coalesce(regexp_full_match(line, '{_NUMBER_PATTERN},{_NUMBER_PATTERN}')
                AND isfinite(x) AND isfinite(y), false) AS valid
        FROM {source})"""


def parsed_lines_cte(name: str, source: str) -> str:
    valid_cte = f"{name} AS (SELECT * FROM {name}_lines WHERE valid)"
    return f"{classified_lines_cte(f'{name}_lines', source)}, {valid_cte}"


def bounds(name: str, source: str) -> str:
    return f"""{name} AS (
        SELECT min(x) AS x_lo, max(x) AS x_hi, min(y) AS y_lo, max(y) AS y_hi
        FROM {source} HAVING count(*) > 0)"""


def scaled(name: str, source: str, bounds_table: str = "bounds") -> str:
    return f"""{name} AS (
        SELECT p.*, if(x_hi = x_lo, 0.5, (x - x_lo) / (x_hi - x_lo)) AS sx,
            if(y_hi = y_lo, 0.5, (y - y_lo) / (y_hi - y_lo)) AS sy
        FROM {source} p, {bounds_table})"""


def _nearest_center_expr(condition: str = "true") -> str:
    return f"""list_min([
        {{'score': {distance("c.center_x", "c.center_y")}, 'cluster_id': c.cluster_id,
          'center': [c.center_x, c.center_y]}}
        FOR c IN members IF {condition}])"""


def _models_subquery(model: str | None) -> str:
    where_clause = f"WHERE model = '{model}'" if model else ""
    return f"(SELECT model, list(centers) AS members FROM centers {where_clause} GROUP BY model)"


def assigned(name: str, source: str, model: str | None) -> str:
    """Add `model`, `cluster_id`, `center` and `score` for one model, or all models if None."""
    return f"{name} AS (SELECT p.*, model, unnest({_nearest_center_expr()}) FROM {source} p, {_models_subquery(model)})"


def statistics(name: str, source: str, keys: str = "cluster_id") -> str:
    """Compute each group's `size`, `score_mean`, `score_std` and sigma and ratio thresholds."""
    return f"""{name} AS (
        SELECT {keys}, count(*) AS size,
            if(min(score) = max(score), min(score), avg(score)) AS score_mean,
            stddev_samp(score) AS score_std,
            score_mean + 5 * score_std AS sigma_limit, 6.2 * score_mean AS ratio_limit
        FROM {source} GROUP BY {keys})"""


def flagged(name: str, source: str, rule: str, keys: str = "cluster_id") -> str:
    """Add the group's statistics and `is_outlier` using the `sigma` or `ratio` rule."""
    return f"""{statistics(f"{name}_groups", source, keys)}, {name} AS (
        SELECT *, coalesce(score > {rule}_limit, false) AS is_outlier
        FROM {source} JOIN {name}_groups USING ({keys}))"""


def moved(name: str, source: str) -> str:
    """Reassign rows in the `k70` micro-clusters flagged by `census` to the next nearest centre."""
    nearest_other_center = _nearest_center_expr("[c.center_x, c.center_y] != center")
    return f"""{name} AS (
        SELECT p.* EXCLUDE (cluster_id, score, center), p.cluster_id AS initial_cluster_id,
            coalesce(if(is_micro, {nearest_other_center}.cluster_id, NULL), p.cluster_id) AS cluster_id
        FROM {source} p JOIN census ON census.cluster_id = p.cluster_id, {_models_subquery("k70")})"""


def neighbor_score_cte(
    name: str, source: str, targets: str, condition: str = "true"
) -> str:
    """Add `score`, the mean of the 2nd to 5th smallest squared distances to the targets `t`."""
    return f"""{name} AS (
        SELECT * FROM {source} LEFT JOIN (
            SELECT p.point_id, list_avg(min({distance("t.sx", "t.sy", "p.")}, 5)[2:5]) AS score
            FROM {source} p JOIN {targets} t ON {condition} GROUP BY p.point_id
        ) USING (point_id))"""


POINTS = ", ".join(
    [
        valid_points_cte("used", "points"),
        bounds("bounds", "used"),
        scaled("scaled", "used"),
    ]
)

FEED = ", ".join(
    [
        valid_points_cte("arrived", "(SELECT DISTINCT * FROM point_feed)"),
        scaled("feed", "arrived"),
    ]
)

VECTORS = """used AS (
    SELECT * FROM feature_vectors
    WHERE len(features) = 12 AND len([v FOR v IN features IF isfinite(v)]) = 12
), coordinates AS (
    SELECT vector_id, source_id, unnest(range(12))::INT AS dim, unnest(features) AS value FROM used
)"""

LANDMARKS = (
    "marks AS (SELECT landmark_id, scaled_x AS sx, scaled_y AS sy FROM landmarks)"
)

LABELS = """labels AS (
    SELECT point_id, last(is_anomaly ORDER BY reviewed_at, review_id) AS label
    FROM point_reviews WHERE is_anomaly IS NOT NULL GROUP BY point_id)"""

# `by_centroid`: centroid detector results for `scaled`.
BY_CENTROID = ", ".join(
    [assigned("near_k50", "scaled", "k50"), flagged("by_centroid", "near_k50", "sigma")]
)

# `census`: cluster sizes for `scaled`. `settled`: its points after micro-cluster reassignment.
REASSIGNED = f"""{assigned("near_k70", "scaled", "k70")}, census AS (
    SELECT c.cluster_id, count(p.score) AS size,
        sum(size) OVER ()::BIGINT // (4 * count(*) OVER ()) AS min_size,
        size < min_size AS is_micro
    FROM centers c LEFT JOIN near_k70 p USING (cluster_id)
    WHERE c.model = 'k70' GROUP BY c.cluster_id
), {moved("settled", "near_k70")}"""

# `tickets`: `settled` plus a sampling key, a uniform hash in [0, 1) times the size of the point's
# cluster as counted before reassignment.
SAMPLING_KEYS = """tickets AS (
    SELECT p.*, ('0x' || md5('sample:1:' || point_id)[:8])::BIGINT / 4294967296 * size AS ticket
    FROM settled p JOIN census USING (cluster_id))"""

# `by_knn`: kNN detector results for `scaled`, scored against the landmarks.
BY_KNN = ", ".join(
    [
        REASSIGNED,
        LANDMARKS,
        neighbor_score_cte("near_marks", "settled", "marks"),
        flagged("by_knn", "near_marks", "ratio"),
    ]
)
