"""Reports and batch jobs that apply operators to the landed tables.

Every report is a function of ``(spark, source)``, where ``source`` is the landing directory. Jobs with options,
multiple result sets or persisted tables also have an entry point that takes a ``Telemetry``.
"""
