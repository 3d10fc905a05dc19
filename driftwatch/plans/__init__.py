"""End-to-end jobs composed from :mod:`driftwatch.operators`."""
