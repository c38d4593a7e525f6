"""Preparation of text corpora for language-model training: cleaning, deduplication,
decontamination, mixing and token output, each as a Spark job over a documents table."""
