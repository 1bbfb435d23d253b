"""End-to-end jobs and named reports, each a function of (spark, data_dir).

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that write take their output folder from :func:`colliderml.sources.work_dir`,
under the cluster's shared checkpoint folder.
"""
