"""Train, tune, calibrate and explain binary classifiers on packed feature tables."""
