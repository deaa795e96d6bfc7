"""Jobs on the stored matrices: splits, feature selection, scaling and layout."""
