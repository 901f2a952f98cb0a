"""Composite jobs that chain operators and write results: the nightly load,
the JSON ingest, the model build and checks, and the explorer view."""
