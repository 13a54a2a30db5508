"""Fixed vocabulary of a three-component mixture experiment.

Column names, allowed categories, tolerances and the constants of the
quadratic (Scheffe) mixture model live here so that every operator plans
against the same names.
"""

from __future__ import annotations

import itertools

# Component fractions and their two descriptors each, component-major.
FRACTIONS = ["x1", "x2", "x3"]
DESCRIPTORS = ["c1_d1", "c1_d2", "c2_d1", "c2_d2", "c3_d1", "c3_d2"]
FEATURES = FRACTIONS + DESCRIPTORS
TARGET = "y"
LEAKY_COLUMNS = ("y", "y_true")
N_COMPONENTS = 3

# Allowed categories, compared exactly (case and spaces matter).
FAMILIES = ("esters", "silicones", "alcanes")
PROTOCOLS = ("v1", "v2")
DEFAULT_PROTOCOL = "v1"
CATEGORICAL_COLUMNS = ("family", "protocol")

# Tolerance of the per-row "fractions sum to one" check on trial tables.
SUM_TOLERANCE = 1.0001e-5
# Tolerance of the same check on scoring requests.
REQUEST_SUM_TOLERANCE = 1e-6

# The six orders of three components, in the order 012, 021, 102, 120, 201, 210.
PERMUTATIONS = list(itertools.permutations(range(N_COMPONENTS)))

# Quadratic mixture model: pure coefficient b_i = 5 + 1.8*d1 - 0.9*d2 + 0.4*d1^2,
# binary coefficient b_ij = 2.4*d_i2*d_j2 - A*|d_i - d_j|^2.
PURE_INTERCEPT = 5.0
PURE_D1 = 1.8
PURE_D2 = -0.9
PURE_D1_SQUARED = 0.4
BINARY_D2_PRODUCT = 2.4
# Per protocol: antagonism A and response offset.
PROTOCOL_CONSTANTS = {"v1": (3.1, 0.0), "v2": (5.4, -1.2)}

# Region requests: defaults and the allowed ranges of their options.
DEFAULT_N_SAMPLES = 4000
DEFAULT_TOP_FRACTION = 0.05
DEFAULT_OBJECTIVE = "maximize"
DEFAULT_SEED = 0
OBJECTIVES = ("maximize", "minimize")
MIN_SAMPLES, MAX_SAMPLES = 100, 50000
MAX_TOP_FRACTION = 0.5
MIN_REGION_SIZE = 3

# Drift: quantile bins, share floor and verdict thresholds.
PSI_BINS = 10
SHARE_FLOOR = 1e-6
PSI_THRESHOLD = 0.2
SHARE_THRESHOLD = 0.4

# Quality gate limits (inclusive).
GATE_MAX_RMSE = 0.19
GATE_MIN_R2 = 0.90
GATE_MAX_GAP = 0.1
PROMOTION_MARGIN = 0.005

# Columns of a raw trial file: declared ones with their types, and allowed extras.
DECLARED_COLUMNS = (
    [("protocol", "string"), ("batch_id", "bigint"), ("family", "string"), ("study_id", "string")]
    + [(c, "double") for c in FRACTIONS]
    + [(c, "double") for c in DESCRIPTORS]
    + [("y", "double")]
)
ALLOWED_EXTRA_COLUMNS = ("trial_id", "run_id", "lab_site", "measured_at", "ingested_at", "note", "split")


def descriptor(component: int, index: int) -> str:
    """Name of descriptor `index` (1-based) of component `component` (1-based)."""
    return f"c{component}_d{index}"
