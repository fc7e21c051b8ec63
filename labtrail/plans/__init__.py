"""End-to-end jobs that read input data and publish results."""
