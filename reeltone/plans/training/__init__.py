"""Jobs that train, tune, compare and stack classifiers."""
