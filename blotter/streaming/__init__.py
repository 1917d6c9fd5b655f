"""Structured Streaming jobs over arriving drop files and report versions.

Every job keeps its progress (and, where it aggregates, its state) in a
checkpoint folder that must sit on storage every executor can reach.
Outputs are written by ``foreachBatch`` into one folder per batch id; a
batch replayed after a failure overwrites its own folder, so no restart
loses or doubles a row.  Readers compact those per-batch folders into the
current table.
"""
