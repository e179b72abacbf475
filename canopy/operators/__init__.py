"""DataFrame -> DataFrame building blocks of the hierarchy engine."""
