"""Load dataflows and the jobs built from them.

* :mod:`~lakeloom.plans.loads`: the four load shapes (full, incremental, rebuild, refresh) and
  merges, on any :class:`~lakeloom.sources.layer.Layer`;
* :mod:`~lakeloom.plans.lake`: all three tables through both layers (nightly, full, first run);
* :mod:`~lakeloom.plans.history_jobs`, :mod:`~lakeloom.plans.current_jobs`: jobs over a snapshot
  folder that write history or current layers;
* :mod:`~lakeloom.plans.reports`, :mod:`~lakeloom.plans.quality`,
  :mod:`~lakeloom.plans.dimension`: read-only views, checks and consumers of the layers;
* :mod:`~lakeloom.plans.stream_jobs`: the streaming loads run over a snapshot folder;
* :mod:`~lakeloom.plans.reference_sql`: DuckDB statements of what each job returns.
"""
