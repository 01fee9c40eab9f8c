"""Preparing text corpora for language-model training: scoring, de-duplication, mixing, token
counts, packing and chat formatting, each as a Spark job over whole tables."""
