"""Training-data preparation on Spark: cleaning, deduplication, scoring and packing of text corpora."""
