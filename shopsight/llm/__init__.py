"""Preparing a text corpus for language-model training: extraction, filtering,
deduplication, decontamination, mixing and token files, as Spark jobs."""
