"""Structured Streaming loads: landed runs are processed as file streams.

Each stream uses ``trigger(availableNow=True)`` so a scheduled run processes
exactly the files landed since the last run and stops; its checkpoint folder
records what was processed, so a restart sees only new runs. Every
micro-batch is merged into the model with idempotent, set-based merges
(``foreachBatch``), which makes a replayed micro-batch harmless.
"""
