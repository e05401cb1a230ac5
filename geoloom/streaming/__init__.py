"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each run processes the files that have arrived since the last run with the same ``output``, and then returns the
table. The jobs take the same parameters as those in :mod:`geoloom.plans`.
"""
