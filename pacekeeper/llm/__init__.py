"""Preparation of text corpora for language-model training: deduplication, scoring,
decontamination, redaction, filtering, archiving and mixing, as Spark jobs."""
