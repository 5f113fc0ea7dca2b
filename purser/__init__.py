"""Purser turns raw passenger manifests into scored predictions on Apache Spark.

``functions``, ``sources``, ``operators`` and ``learning`` work on any table. ``passengers`` holds
the domain logic, and ``plans`` and ``streaming`` combine the two into batch and streaming jobs.
"""
