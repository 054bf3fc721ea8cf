"""Preparing text corpora for language-model training: filtering, near-duplicates, mixing, sharding, packing,
token files, web archives, vector search and language-model scoring, each as Spark jobs over whole tables."""
