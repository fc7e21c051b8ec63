"""User-facing reports: the scored roster and data quality checks on its inputs."""
