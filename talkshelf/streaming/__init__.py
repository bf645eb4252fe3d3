"""Structured Streaming jobs.

No job sets a watermark, because late rows must be processed however late they arrive. Each job
resumes from its checkpoint and writes idempotently, so replaying a micro-batch is safe.

The ``stream_*`` functions process the files available in ``landing_dir`` and return the resulting
table; when rerun with the same ``output_dir``, they resume where they left off. Without a
``landing_dir`` they read the files of the saved input table. To run a job continuously, build its
``StreamJob`` from any streaming DataFrame and call ``start``.
"""
