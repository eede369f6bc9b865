"""Default detector parameters. Threshold factors apply to squared distances."""

# K-means: fitting method, seed and maximum number of iterations over the full dataset.
METHOD = "lloyd"
SEED = 1
MAX_ITER = 20

# Centroid detector: number of clusters, and threshold in standard deviations above the mean.
CENTROID_K = 50
SIGMA_FACTOR = 5.0

# Neighbor detector: number of clusters, and threshold as a multiple of the mean.
NEIGHBOR_K = 70
RATIO_FACTOR = 6.2

# Centroid detector variant whose threshold depends only on the mean.
MEAN_VARIANT_K = 100
MEAN_VARIANT_FACTOR = 5.0

# A micro-cluster is smaller than the average cluster size divided by this value.
SMALL_CLUSTER_DIVISOR = 4

# Average number of points sampled per cluster.
SAMPLES_PER_CLUSTER = 30

# The kNN score skips the nearest SKIPPED_NEIGHBORS targets and averages over the next NEIGHBORS.
SKIPPED_NEIGHBORS = 1
NEIGHBORS = 4
FIRST_RANK = SKIPPED_NEIGHBORS + 1
LAST_RANK = SKIPPED_NEIGHBORS + NEIGHBORS
