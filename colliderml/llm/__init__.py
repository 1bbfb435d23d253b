"""Preparing text corpora for language-model training: cleaning, deduplication, tokenization and packing.

Operators take a ``documents`` DataFrame (``doc_id`` bigint, ``text`` string, any further columns) and
work on whole texts. ``jobs`` holds ready-made jobs of ``(spark, data_dir)``. Python work runs on Arrow
batches inside Spark tasks; nothing that grows with the corpus passes through the driver.
"""
