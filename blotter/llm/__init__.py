"""Preparation of language-model training text: filters, scores,
near-duplicate detection, decontamination, archives and packing.

The operators take and return DataFrames.  ``blotter.llm.queries`` applies
them to a folder of tables."""
