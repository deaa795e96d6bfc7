"""Jobs on review text: loading, cleaning, cues, vocabularies and feature matrices."""
