"""End-to-end loads. Each public job takes ``(spark, base_dir)`` and reads the
raw tables stored in ``base_dir``; the DataFrame-level steps are exposed too so
that callers can feed their own inputs."""
