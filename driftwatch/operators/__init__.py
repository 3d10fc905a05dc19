"""Relational building blocks shared by the jobs in :mod:`driftwatch.plans`."""
