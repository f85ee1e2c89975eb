"""The streaming jobs, each built from a ``Deployment``, and the dashboard that they feed."""
