"""Training-data preparation: filtering, de-duplication, mixing, packing, formatting and search of text corpora."""
