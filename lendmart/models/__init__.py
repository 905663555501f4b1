"""Models built on the feature and label stores. Training is distributed; only parameters are collected to the driver."""
