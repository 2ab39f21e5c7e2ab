"""Preparing text corpora for language-model training: extraction, archives,
deduplication, filtering, decontamination and packing."""
