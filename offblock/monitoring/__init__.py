"""Monitoring tables built from the JSON logs of the transform and the upload and lookup services."""
