"""Jobs that process historical model results: the scoring log and manually maintained score sheets."""
