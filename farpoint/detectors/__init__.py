"""End-to-end outlier detectors built from the operators.

`detect_*` functions fit their own centers, while `judge_*` functions take precomputed ones. Both
return every valid row with its `cluster_id`, `score`, `score_limit` and `is_outlier`. The classes
hold parameters fitted on historical data and score new points, batch or streaming, without a shuffle.
"""
