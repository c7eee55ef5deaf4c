"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Each query runs its job on the full tables with the default config. Any job output is written to a
new directory under ``spark.checkpoint.dir``, and the query reads its result back from there.
To keep the outputs, call the jobs in ``plans``, ``models`` and ``streaming`` with your own paths.

The ``sql`` directory contains reference SQL for most queries; see ``definitions``.
"""
