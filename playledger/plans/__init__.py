"""End-to-end jobs: each takes (spark, data_dir), reads the input tables below
``data_dir`` and returns its result as a DataFrame.

Modules group the jobs by subject: ``warehouse`` (listening questions and checks
on the warehouse tables), ``cleaning`` (raw pages to clean plays), ``loads``
(building and updating the model), ``charts`` (chart and library loads),
``consolidation`` (case-variant merging and repair).
"""
